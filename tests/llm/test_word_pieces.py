"""Guessed and checked tokens against the tokenizer's own encoding."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopledger.llm.word_pieces import MergeTable, WordEncoder, encode_documents

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def test_every_text_encodes_and_decodes_as_the_tokenizer_does(spark, tokenizer):
    texts = [
        "Hello there, it's 12345 o'clock!!! don't WE'LL",
        "ÜBER straße ΣΑΣ İstanbul été na me  x 日本語 🙂🙂 \x00\x01",
        "before<|endoftext|>after <|startoftext|><|endoftext|> <|endoftext|",
        "a" * 3000 + " " + "!" * 500,
        " \n\t ",
        " ",
        "",
        None,
        "repeated words repeated words",
        "repeated words repeated words",
    ]
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(None, "no id", "de")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(2)
    found = {r.doc_id: r for r in encode_documents(frame, FILE).collect()}
    assert len(found) == len(rows)
    for key, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[key].ids, "<u4").tolist() == ids, text
        assert found[key].decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert encode_documents(frame.limit(0), FILE).collect() == []


def test_random_words_encode_as_the_tokenizer_does(tokenizer):
    draw = random.Random(5)
    syllables = ["an", "the", "ing", "er", "ss", "s", "a", "aa", "tion", "in", "x", "re", "ll", "ä", "o", "un"]
    words = ["".join(draw.choices(syllables, k=draw.randint(1, 9))) for _ in range(20_000)]
    expected = [e.ids for e in tokenizer.encode_batch(words, add_special_tokens=False)]
    assert WordEncoder(FILE).encode_words(words) == expected


def test_merging_prefers_early_merges_then_the_left():
    vocabulary = {"a": 0, "b": 1, "ab": 2, "aa": 3, "aab": 4}
    table = MergeTable(vocabulary, [["a", "b"], ["a", "a"], ["aa", "b"]])
    assert table.merge("aaab") == [3, 2]
    assert table.merge("aaa") == [3, 0]
    # "aab" is a token that merging never makes: "ab" comes first.
    assert table.encode(["aab", "aaab", "aaa", "b"]) == [[0, 2], [3, 2], [3, 0], [1]]


def test_vocabularies_that_the_check_cannot_judge_are_refused():
    with pytest.raises(ValueError):
        MergeTable({"a": 0, "b": 1, "ab": 3, "ba": 2}, [["a", "b"], ["b", "a"]])
