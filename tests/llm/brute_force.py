"""Pure-Python reference implementations that share no code with the operators under test. Rows are (doc_id, text)."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def words(text):
    return re.findall(f"[^{ASCII_WHITESPACE}]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def order(doc_id):
    return math.inf if doc_id is None else doc_id


def measurements(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def deduplicate_lines(rows, min_chars=10):
    """Yield (doc_id, deduplicated text, line count, dropped line count) for each row."""
    min_id_by_line = defaultdict(lambda: math.inf)
    for doc_id, text in rows:
        for line in ascii_lower(text).split("\n"):
            min_id_by_line[line.strip(ASCII_WHITESPACE)] = min(
                min_id_by_line[line.strip(ASCII_WHITESPACE)], order(doc_id)
            )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keys = [ascii_lower(line).strip(ASCII_WHITESPACE) for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < min_chars or min_id_by_line[key] == order(doc_id)
        ]
        yield doc_id, None if text is None else "\n".join(kept_lines), len(lines), len(
            lines
        ) - len(kept_lines)


def deduplicate_substrings(rows, width=50):
    """Yield (doc_id, removed spans, remaining bytes) for each row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(encoded_rows, key=lambda row: order(row[0])):
        for start in range(len(data) - width + 1):
            min_id_by_window.setdefault(data[start : start + width], order(doc_id))
    for doc_id, data in encoded_rows:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_id_by_window[data[start : start + width]] < order(doc_id):
                duplicate_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def shingles(text, n_words=5):
    tokens = words(ascii_lower(text))
    return frozenset(
        tuple(tokens[i : i + n_words])
        for i in range(max(len(tokens) - n_words + 1, bool(tokens)))
    )


def find_similar_pairs(rows, n_words=5, percent=75):
    """Yield pairs of row indices whose shingle sets overlap with a Jaccard similarity of at least `percent`%."""
    shingle_sets = [shingles(text, n_words) for _, text in rows]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            yield i, j


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def near_duplicate_groups(rows, n_words=5, percent=75):
    """Yield (doc_id, shingle count, minimum doc_id in the component) for each row."""
    components = find_connected_components(
        range(len(rows)), find_similar_pairs(rows, n_words, percent)
    )
    for i, (doc_id, text) in enumerate(rows):
        yield doc_id, len(shingles(text, n_words)), min(
            (rows[member][0] for member in components[i]), key=order
        )


def compute_source_targets(sizes, weights, scale=1.5, max_copies=2):
    targets, remaining_budget, uncapped_sources = (
        {},
        scale * sum(sizes.values()),
        set(sizes),
    )
    while True:
        total_weight = sum(weights[source] for source in uncapped_sources)
        shares = {
            source: (
                remaining_budget * weights[source] / total_weight
                if total_weight
                else 0.0
            )
            for source in uncapped_sources
        }
        sources_over_cap = {
            source
            for source in uncapped_sources
            if shares[source] > max_copies * sizes[source]
        }
        if not sources_over_cap:
            return targets | shares
        for source in sources_over_cap:
            targets[source] = float(max_copies * sizes[source])
            remaining_budget -= targets[source]
        uncapped_sources -= sources_over_cap
