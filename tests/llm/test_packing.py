"""Packing: token ids against the tokenizer on whole texts, and every capacity."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from shopledger.llm.packing import Capacity, best_fit, pack_documents


def _documents():
    pick = random.Random(2)
    words = ["the", "Don't", "naïve", "été", "12,5", "日本", "́x", "a\xa0b", "ΑΣ", "<|endoftext|>", "\x1c!"]
    text = lambda n: "".join(pick.choice(words) + pick.choice([" ", "\n", "  \t"]) for _ in range(n))
    sizes = [0, 1, 5, 300, 600, 700, 900, 3000]
    return [(k, text(pick.choice(sizes))) for k in range(60)] + [(90, None), (91, ""), (91, ""), (None, "x")]


def test_pieces_hold_the_tokens_of_whole_texts(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    documents = _documents()
    expected = []
    for doc_id, text in documents:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            own = ids[start : start + 2048]
            expected.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes())))
    rows = pack_documents(spark.createDataFrame(documents, "doc_id long, text string").repartition(3), path).collect()
    key = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted([tuple(r)[:5] for r in rows], key=key) == sorted(expected, key=key)
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        ends = [0] + [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, path).collect() == []


@pytest.mark.parametrize("by_dot_product", [False, True])
def test_every_capacity_holds(by_dot_product):
    lengths = np.random.default_rng(4).integers(1, 100, 500)
    capacity = Capacity(100, 4, 6000, (1.0, 0.2, 0.5), by_dot_product)
    lengths = np.minimum(lengths, 77)
    sequence, _ = best_fit(lengths, capacity)
    for name in np.unique(sequence):
        own = lengths[sequence == name]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 6000
    with pytest.raises(ValueError):
        best_fit(np.array([101]), capacity)


def test_few_sequences():
    lengths = np.random.default_rng(5).integers(1, 2049, 4000)
    sequence, _ = best_fit(lengths, Capacity())
    assert len(np.unique(sequence)) <= 1.02 * lengths.sum() / 2048
