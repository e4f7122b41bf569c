import random

import pyarrow as pa
import pytest

from mailsift.llm.plain_words import MAX_LETTERS, PlainWordEncoder
from mailsift.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from mailsift.llm.tokenizing import load_tokenizer, tokenizer_path

LATIN_LETTERS = "".join(letter for letter in map(chr, range(0x180)) if letter.isalpha())


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(tokenizer_path(PACKING_TOKENIZER))


@pytest.mark.parametrize(
    "alphabet",
    ["a", "ha", "etaoinshrdluÉéñß", LATIN_LETTERS],
    ids=["one", "two", "common", "latin"],
)
def test_token_ids_match_tokenizer_on_random_words(tokenizer, alphabet):
    rng = random.Random(0)
    encoder = PlainWordEncoder(tokenizer)
    words = pa.array(
        " " + "".join(rng.choices(alphabet, k=rng.randint(1, MAX_LETTERS)))
        for _ in range(3000)
    )
    words = words.filter(encoder.accepts(words))
    expected = tokenizer.encode_batch(words.to_pylist(), add_special_tokens=False)
    assert len(words) > 2500 and encoder.encode(words).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_rejects_unsupported_inputs_and_tokenizers(tokenizer):
    unsupported_inputs = [
        "",
        " ",
        " it's",
        " a1",
        " two words",
        " word\n",
        " İz",
        " é",
        " ΟΔΟΣ",
        " " + "a" * (MAX_LETTERS + 1),
    ]
    assert not PlainWordEncoder(tokenizer).accepts(pa.array(unsupported_inputs)).any()
    assert (
        not PlainWordEncoder(load_tokenizer(tokenizer_path(COUNTING_TOKENIZER)))
        .accepts(pa.array([" word"]))
        .any()
    )
