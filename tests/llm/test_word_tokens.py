"""The memory of words, and words tokenised in lines against words tokenised alone."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shopledger.llm import packing, word_pieces
from shopledger.llm.word_tokens import WordTokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def _texts(tokens, texts):
    found = []
    for _, _, ids, ends in tokens.encode_texts(pa.array(texts, pa.string())):
        found += [ids[a:b].tolist() for a, b in zip([0, *ends[:-1]], ends)]
    return found


@pytest.mark.parametrize("most_words", [2, 100])
def test_a_word_is_tokenised_once_while_the_memory_has_room(most_words):
    asked = []

    def tokenise(words):
        asked.extend(words)
        return np.array([ord(c) for w in words for c in w]), np.array([len(w) for w in words])

    tokens = WordTokens(tokenise, most_words)
    assert _texts(tokens, ["ab c ab", None, "", " d"]) == [[97, 98, 99, 97, 98], [], [], [100]]
    assert _texts(tokens, ["c", "e\tab"]) == [[99], [101, 97, 98]]
    assert sorted(asked) == (["ab", "ab", "c", "c", "d", "e"] if most_words == 2 else ["ab", "c", "d", "e"])


@pytest.mark.parametrize(
    "task, memory",
    [
        (lambda b: packing._pieces(b, FILE, 2048), lambda: packing._word_tokens(FILE)),
        (lambda b: word_pieces._encode(b, FILE), lambda: word_pieces._encoder(FILE)[1]),
    ],
)
def test_later_tasks_of_a_worker_know_the_words_of_earlier_ones(monkeypatch, task, memory):
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["some words, here", "more words"]})
    first = list(task(iter([batch])))
    monkeypatch.setattr(memory(), "tokenise", lambda words: pytest.fail(f"tokenised again: {words}"))
    assert list(task(iter([batch]))) == first


def test_words_in_lines_have_the_ids_of_single_words():
    draw = random.Random(8)
    # Made up: combining marks and white space of other kinds at the ends of words.
    parts = ["an", "The", "'s", "'", "...", "12", "é", "é", "́", "̈", "\xa0", " ", "\x1c", "\x85", "İ", "ΑΣ", "ß", "日本", "각", "ᄀ", "ᅡ", "🙂", "\x00", "<|endoftext|>", "<|end"]
    words = ["".join(draw.choices(parts, k=draw.randint(1, 6))) for _ in range(40_000)]
    tokenizer = Tokenizer.from_file(FILE)
    expected = [e.ids for e in tokenizer.encode_batch(words, add_special_tokens=False)]
    ids, sizes = packing.WordTokenizer(FILE)(words)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == expected
    assert [x.tolist() for x in packing.WordTokenizer(FILE)([])] == [[], []]
