"""Token ids of texts put together at random (made up for the tests)."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from levelcast.llm.tokens import WordEncoder, tokenizer_path

PLAIN = ["a", "bc", " ", "  ", "\n", "\n\n", "'s", "'", "é", "ß", "1", "42", ".", ",", "***", "—", "x", " a", "I", "_"]
ODD = ["\t", "\x01", "é", "<", "≮", "漢字", " ", "İ", "²", "<|endoftext|>", "‍", "🙂", "\r\n"]


@pytest.mark.parametrize("name, spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_ids_are_those_of_the_library(name, spaces):
    pick = random.Random(3)
    texts = ["".join(pick.choices(PLAIN + ODD * (i % 2), k=pick.randint(0, 14))) for i in range(8000)]
    encoder, library = WordEncoder(tokenizer_path(name), spaces), Tokenizer.from_file(tokenizer_path(name))
    for at in range(0, len(texts), 400):
        block = texts[at:at + 400]
        assert [x.tolist() for x in encoder.encode(block)] == [
            e.ids for e in library.encode_batch(block, add_special_tokens=False)]


def test_few_words_stay_when_a_task_ends():
    encoder = WordEncoder(tokenizer_path("word_bpe_49k.json"), spaces=False, limit=1000)
    texts = [" ".join(f"w{i}" for i in range(900)), " ".join(f"w{i % 100}" for i in range(900))]
    before = [x.tolist() for x in encoder.encode(texts)]
    encoder.shrink()
    assert 100 <= len(encoder.words) <= 250
    assert [x.tolist() for x in encoder.encode(texts)] == before
