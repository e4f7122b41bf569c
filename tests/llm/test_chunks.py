from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mailsift.llm import chunks
from mailsift.llm.arrays import mix64
from tests.llm.corpus import make_df, get_executed_plan, assert_same_rows


@pytest.mark.parametrize(("fan_out", "legs"), [(4096, 1), (3, 3)])
def test_every_chunk_receives_duplicate_counts_and_min_labels(
    spark, monkeypatch, fan_out, legs
):
    def extract_hashes(chunk):
        return mix64(chunk["text"].cast(pa.uint64()).to_numpy()), chunk[
            "rank"
        ].to_numpy().astype(np.uint32)

    def attach_stats(chunk, lookup_stats):
        counts, labels = lookup_stats(extract_hashes(chunk)[0])
        return pa.table(
            {
                "rank": chunk["rank"],
                "n_rows": chunk["n_rows"],
                "n_docs": counts,
                "least": labels,
            }
        )

    monkeypatch.setattr(chunks, "FAN_OUT", fan_out)
    texts = [str(7 if i % 3 == 0 else i * i % 401) for i in range(300)]
    docs = make_df(spark, [*enumerate(texts), *[(1, texts[1])] * 50])
    result = chunks.map_with_duplicate_stats(
        docs,
        extract_hashes,
        attach_stats,
        "rank long, n_rows long, n_docs long, least long",
        30,
    )

    counts = Counter(texts)
    min_labels = {
        text: texts.index(text) if count > 1 else 0 for text, count in counts.items()
    }
    assert_same_rows(
        result,
        [
            (i, 1 + 50 * (i == 1), counts[text], min_labels[text])
            for i, text in enumerate(texts)
        ],
    )
    final_plan = get_executed_plan(result).split("Initial Plan")[0]
    assert (
        final_plan.count("FlatMapGroupsInArrow") == 2 * legs
        and "ReusedExchange" in final_plan
    )
