"""Pack tokenised documents into training sequences by vector best-fit.

Every sequence has three capacities: tokens, number of documents, and attention cost
(the sum of squared lengths, since attention stays within a document).  A piece goes
to the sequence that can still take it under all three and scores best, either by the
smallest weighted residual norm afterwards or by the largest weighted dot product of
what the piece needs and what is left.

A Python worker tokenises a distinct word once and looks it up from then on.  Only lengths
travel; random groups of pieces of bounded size are packed independently.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.storage import read_table, stored
from shopledger.llm.word_tokens import WordTokens
from shopledger.llm.worker_memory import returns_memory

#: Words tokenised as one line of text, and lines in one call.
WORDS_IN_LINE, LINES_AT_ONCE = 64, 256
#: Pieces packed together in one task.
PIECES_AT_ONCE = 5_000
END_OF_DOCUMENT = 0


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each limit weighs in the choice of a sequence."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)
    by_dot_product: bool = False


class WordTokenizer:
    """Token ids of single words, from a tokenizer file."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and how many each has.

        A call costs more than a word, so words go through in lines of many.  The place of a
        token in its line tells whose it is.
        """
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        ids, places = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for first in range(0, len(words), WORDS_IN_LINE * LINES_AT_ONCE):
            at = range(first, min(first + WORDS_IN_LINE * LINES_AT_ONCE, len(words)), WORDS_IN_LINE)
            lines = [" ".join(words[i : i + WORDS_IN_LINE]) for i in at]
            for i, line in zip(at, self.tokenizer.encode_batch(lines, add_special_tokens=False)):
                ids.append(np.array(line.ids, np.uint32))
                places.append(np.fromiter((a for a, _ in line.offsets), np.int64, len(line)) + starts[i])
        word = np.searchsorted(starts, np.concatenate(places), "right") - 1
        return np.concatenate(ids), np.bincount(word, minlength=len(words))


@cache
def _word_tokens(tokenizer_file: str) -> WordTokens:
    """One memory of words for all tasks that a Python worker runs."""
    return WordTokens(WordTokenizer(tokenizer_file))


@returns_memory
def _pieces(batches: Iterable[pa.RecordBatch], tokenizer_file: str, longest: int) -> Iterator[pa.RecordBatch]:
    tokens = _word_tokens(tokenizer_file)
    end_mark = np.array([END_OF_DOCUMENT], np.uint32)
    for batch in batches:
        for done, _, ids, ends in tokens.encode_texts(batch.column(1)):
            rows, starts, lengths, sums = [], [], [], []
            for row, (a, b) in enumerate(zip(np.r_[0, ends[:-1]], ends)):
                own = np.concatenate([ids[a:b], end_mark]).astype("<u4")
                for start in range(0, len(own), longest):
                    piece = own[start : start + longest]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    sums.append(zlib.crc32(piece.tobytes()))
            starts = np.array(starts, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.array(rows) + done)),
                    pa.array((starts // longest).astype(np.int32)),
                    pa.array(starts),
                    pa.array(lengths, pa.int64()),
                    pa.array(sums, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset for each piece, longest pieces first."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)
    order = np.argsort(-lengths, kind="stable")
    least = np.array([lengths.min(initial=0), 1, float(lengths.min(initial=0)) ** 2])
    left = np.zeros((3, len(lengths)))
    names = np.zeros(len(lengths), np.int64)
    used, opened = 0, 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in order:
        need = np.array([lengths[piece], 1, float(lengths[piece]) ** 2])
        if (need > limits).any():
            raise ValueError(f"a piece of {lengths[piece]} tokens exceeds the capacity of a sequence")
        open_left = left[:, :used]
        fits = np.flatnonzero((open_left >= need[:, None]).all(axis=0))
        if len(fits):
            share = open_left[:, fits] / limits[:, None]
            if capacity.by_dot_product:
                score = -(weights * need / limits) @ share
            else:
                score = weights @ (share - (need / limits)[:, None]) ** 2
            chosen = fits[np.argmin(score)]
        else:
            chosen, used = used, used + 1
            left[:, chosen], names[chosen], opened = limits, opened, opened + 1
        sequence[piece] = names[chosen]
        offset[piece] = capacity.tokens - left[0, chosen]
        left[:, chosen] -= need
        if (left[:, chosen] < least).any():
            # Nothing fits any more: the last open sequence takes its place.
            used -= 1
            left[:, chosen], names[chosen] = left[:, used], names[used]
    return sequence, offset


def _pack(group: pa.Table, capacity: Capacity) -> pa.Table:
    sequence, offset = best_fit(group.column("length").to_numpy(), capacity)
    sequence += group.column("bin_group")[0].as_py() << 32
    return group.drop_columns(["bin_group"]).append_column("sequence_id", pa.array(sequence)).append_column(
        "offset", pa.array(offset)
    )


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Place every document in a sequence; only longer ones are cut, into whole sequences.

    Each document ends with one end mark (id 0).  A NULL or empty text is just that mark.
    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (token ids before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  Repeated rows are packed
    as often as they occur.
    """
    longest = min(capacity.tokens, int(capacity.attention**0.5))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_pieces, tokenizer_file=tokenizer_file, longest=longest), schema
    )
    spark = documents.sparkSession
    pieces = stored(spark, pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    groups = -(-pieces.count() // PIECES_AT_ONCE) or 1
    grouped = pieces.withColumn("bin_group", F.pmod(F.xxhash64("row"), F.lit(groups))).drop("row")
    return grouped.groupBy("bin_group").applyInArrow(
        lambda group: _pack(group, capacity), f"{schema}, sequence_id long, offset long"
    )


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents of a data folder, with the tokenizer in the folder ``TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file)
