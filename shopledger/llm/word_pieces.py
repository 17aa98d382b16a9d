"""Encode texts with a byte-pair vocabulary by guessing tokens and checking the guess.

Each distinct word is first cut greedily into the longest tokens of the vocabulary.  Such a
cut is what merging would give exactly if no merge would ever have joined two neighbouring
tokens across their border.  That is checked for all pairs of neighbours at once.  Only
words that fail are merged step by step.

This works for vocabularies whose tokenizer drops white space and in which each merge makes
a new token, later merges ones with higher ids.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.storage import read_table
from shopledger.llm.word_tokens import WordTokens
from shopledger.llm.worker_memory import returns_memory

NEVER = np.iinfo(np.int64).max


class MergeTable:
    """Tokens of a vocabulary, the merge that makes each, and the merges of neighbours.

    A merge is named by the id of the token it makes, so smaller ids are merged earlier.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], word_end: str = ""):
        self.vocabulary, self.word_end = vocabulary, word_end
        self.longest = max(map(len, vocabulary), default=0)
        self.size = max(vocabulary.values(), default=0) + 1
        self.joined = {(vocabulary[a], vocabulary[b]): vocabulary[a.removesuffix(word_end) + b] for a, b in merges}
        made = list(self.joined.values())
        if len(made) < len(merges) or any(a >= b for a, b in zip(made, made[1:])):
            raise ValueError("every merge must make a new token with a higher id than the merges before it")
        # A base symbol is made by no merge: it exists from the start.
        self.born = np.full(self.size, -1)
        self.born[made] = made
        self.left, self.right = np.full((2, self.size), -1)
        pairs = np.array(list(self.joined), np.int64).reshape(-1, 2)
        self.left[made], self.right[made] = pairs.T
        codes = pairs[:, 0] * self.size + pairs[:, 1]
        order = np.argsort(codes)
        self.codes, self.made = np.append(codes[order], NEVER), np.append(np.array(made, np.int64)[order], NEVER)
        self.reachable = self._reachable(made)

    def _reachable(self, made: list[int]) -> np.ndarray:
        """Tokens that merging makes of their own characters."""
        own = np.ones(self.size, bool)
        own[made] = self.first_crossing(self.left[made], self.right[made]) == made
        for token in made:
            own[token] &= own[self.left[token]] and own[self.right[token]]
        return own

    def first_crossing(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The earliest merge that joins two neighbouring tokens across their border.

        Both tokens are taken apart again, the later-made side first, so that every two
        symbols that ever faced each other at the border are looked up once.  A merge of
        two symbols happens only while neither has been used up by another merge; between
        equal merges, the one further left comes first.
        """
        found = np.full(len(left), NEVER)
        row = np.arange(len(left))
        left, right = np.array(left, np.int64), np.array(right, np.int64)
        left_used, right_used = np.full((2, len(left)), NEVER)
        while len(row):
            code = left * self.size + right
            at = np.searchsorted(self.codes, code)
            merge = np.where(self.codes[at] == code, self.made[at], NEVER)
            happens = (merge < left_used) & (merge <= right_used)
            found[row[happens]] = np.minimum(found[row[happens]], merge[happens])
            undo_left = self.born[left] > self.born[right]
            left_used = np.where(undo_left, self.born[left], left_used)
            right_used = np.where(undo_left, right_used, self.born[right])
            left, right = np.where(undo_left, self.right[left], left), np.where(undo_left, right, self.left[right])
            on = right >= 0
            row, left, right, left_used, right_used = (a[on] for a in (row, left, right, left_used, right_used))
        return found

    def guess(self, word: str) -> list[int]:
        """The longest token at each place; only the last one carries the mark of a word's end."""
        whole = self.vocabulary.get(word + self.word_end)
        if whole is not None:
            return [whole]
        ids, at, size = [], 0, len(word)
        while at < size:
            ending = self.vocabulary.get(word[at:] + self.word_end) if size - at <= self.longest else None
            if ending is not None:
                return [*ids, ending]
            for end in range(min(size - (self.word_end != ""), at + self.longest), at, -1):
                token = self.vocabulary.get(word[at:end])
                if token is not None:
                    break
            else:
                raise ValueError(f"the vocabulary has no token for {word[at]!r}")
            ids.append(token)
            at = end
        return ids

    def merge(self, word: str) -> list[int]:
        """Merge the characters of a word, always the earliest merge, the leftmost first."""
        ids = [self.vocabulary[c] for c in word[:-1]] + [self.vocabulary[word[-1] + self.word_end]]
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        waiting = [(m, i) for i, pair in enumerate(zip(ids, ids[1:])) if (m := self.joined.get(pair)) is not None]
        heapq.heapify(waiting)
        while waiting:
            merge, i = heapq.heappop(waiting)
            j = after[i]
            if j >= len(ids) or self.joined.get((ids[i], ids[j])) != merge:
                continue
            ids[i], ids[j], after[i] = merge, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (m := self.joined.get((ids[a], ids[b]))) is not None:
                    heapq.heappush(waiting, (m, a))
        return [x for x in ids if x >= 0]

    def encode(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word."""
        guesses = list(map(self.guess, words))
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        ids = np.fromiter((x for g in guesses for x in g), np.int64, int(sizes.sum()))
        word = np.repeat(np.arange(len(words)), sizes)
        wrong = ~self.reachable[ids]
        inside = np.flatnonzero(word[1:] == word[:-1])
        codes, pair = np.unique(ids[inside] * self.size + ids[inside + 1], return_inverse=True)
        wrong[inside] |= (self.first_crossing(codes // self.size, codes % self.size) < NEVER)[pair]
        for i in np.unique(word[wrong]).tolist():
            guesses[i] = self.merge(words[i])
        return guesses


class WordEncoder:
    """A tokenizer file: its rules for cutting texts into words, and its merges."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        settings = json.loads(tokenizer.to_str())
        model = settings["model"]
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.merges = MergeTable(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.marks = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.any_mark = re.compile("|".join(f"({re.escape(m)})" for m in sorted(self.marks, key=len, reverse=True)) or "(?!)")
        self.texts = np.full(max([self.merges.size - 1, *self.marks.values()]) + 1, b"", object)
        for text, token in (model["vocab"] | self.marks).items():
            self.texts[token] = text.encode()

    def _plain(self, words: list[str]) -> list[list[int]]:
        """Ids of words without marks such as an end of text."""
        clean = self.normalizer.normalize_str(" ".join(words)).split(" ")
        if len(clean) != len(words):
            # Some word holds white space of another kind.
            clean = list(map(self.normalizer.normalize_str, words))
        starts = np.cumsum([0, *(len(w) + 1 for w in clean)])
        parts = self.splitter.pre_tokenize_str(" ".join(clean))
        at = np.searchsorted(starts, np.fromiter((span[0] for _, span in parts), np.int64, len(parts)), "right") - 1
        distinct = list(dict.fromkeys(part for part, _ in parts))
        ids = dict(zip(distinct, self.merges.encode(distinct)))
        found: list[list[int]] = [[] for _ in words]
        for word, (part, _) in zip(at.tolist(), parts):
            found[word] += ids[part]
        return found

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of words that hold no ASCII white space."""
        if not self.any_mark.search(" ".join(words)):
            return self._plain(words)
        cut = [[p for p in self.any_mark.split(w) if p] for w in words]
        plain = list(dict.fromkeys(p for parts in cut for p in parts if p not in self.marks))
        ids = dict(zip(plain, self._plain(plain))) | {m: [i] for m, i in self.marks.items()}
        return [[i for p in parts for i in ids[p]] for parts in cut]

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' own texts, one space between them."""
        return b" ".join(self.texts[ids].tolist())


@cache
def _encoder(tokenizer_file: str) -> tuple[WordEncoder, WordTokens]:
    """An encoder and its memory of words, for all tasks that a Python worker runs."""
    encoder = WordEncoder(tokenizer_file)

    def tokenise(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = encoder.encode_words(words)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        return np.fromiter(chain.from_iterable(coded), np.uint32, int(sizes.sum())), sizes

    return encoder, WordTokens(tokenise)


@returns_memory
def _encode(batches: Iterable[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    encoder, tokens = _encoder(tokenizer_file)
    for batch in batches:
        for first, last, ids, ends in tokens.encode_texts(batch.column(1)):
            own = [ids[a:b] for a, b in zip(np.r_[0, ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, last - first),
                    pa.array([x.astype("<u4").tobytes() for x in own], pa.binary()),
                    pa.array(map(encoder.decode, own), pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "ids", "decoded"],
            )


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to.

    Returns ``doc_id``, ``ids`` (binary: unsigned little-endian 32-bit integers, as training
    files hold them) and ``decoded`` (the tokens' texts joined by spaces, word ends marked).
    NULL and empty texts have no ids and decode to an empty text.  Repeated rows and NULL ids
    stay as they are; other columns are left out.
    """
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string"
    return documents.select("doc_id", "text").mapInArrow(partial(_encode, tokenizer_file=tokenizer_file), schema)


def run_word_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents, with the tokenizer in the folder ``TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(read_table(spark, root, "documents"), tokenizer_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
