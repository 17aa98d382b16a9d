"""Find benchmark passages in training texts with a positional inverted index.

The index is split by documents.  Each segment holds the postings of some whole
texts: for every word, the ascending positions at which it occurs.  A phrase is
found by taking the postings of its rarest word, shifting them to where the
phrase would begin, and intersecting them with the shifted postings of its other
words, again from the rarest on.  Segments are searched independently, so neither
a frequent word nor a passage that a third of all texts share is ever gathered in
one task, and the work grows in proportion to the texts.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from shopledger.llm.storage import read_table, stored
from shopledger.llm.words import NOT_ALPHANUMERIC, all_words, find_words, text_bytes
from shopledger.llm.worker_memory import returns_memory

#: A segment is closed once it holds this many words.
SEGMENT_WORDS = 2_000_000
#: Benchmark items searched for at once; their words are sent to every task.
ITEMS_AT_ONCE = 20_000


@returns_memory
def _segments(batches: Iterable[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    ids, lengths, hashes, held = [], [], [], 0

    def close() -> pa.RecordBatch:
        sizes = np.concatenate(lengths)
        words = np.concatenate(hashes)
        # One unused position after each text keeps phrases from reaching into the next.
        row = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(words, kind="stable")
        words = words[order]
        first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]][: len(words)])
        columns = (
            words[first],
            np.append(first, len(words)).astype(np.uint32),
            (order + row[order]).astype(np.uint32),
        )
        all_ids = pa.chunked_array(ids, type=id_type).combine_chunks()
        arrays = [
            pa.ListArray.from_arrays([0, len(all_ids)], all_ids),
            pa.ListArray.from_arrays([0, len(sizes)], pa.array(sizes, pa.int64())),
            *(pa.array([c.tobytes()], pa.binary()) for c in columns),
        ]
        return pa.RecordBatch.from_arrays(
            arrays, names=["ids", "lengths", "words", "ends", "positions"]
        )

    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        done = 0
        for part in find_words(data, offsets, NOT_ALPHANUMERIC, fold_case=True):
            # Texts without words at either end of a part belong to some segment too.
            upto = int(part.row[-1]) + 1 if len(part.row) else done
            if upto > done:
                ids.append(batch.column(0).slice(done, upto - done))
                lengths.append(np.bincount(part.row - done, minlength=upto - done))
                hashes.append(part.hash)
                held += len(part.hash)
                done = upto
            if held >= SEGMENT_WORDS:
                yield close()
                ids, lengths, hashes, held = [], [], [], 0
        if done < batch.num_rows:
            ids.append(batch.column(0).slice(done))
            lengths.append(np.zeros(batch.num_rows - done, np.int64))
            hashes.append(np.zeros(0, np.uint64))
    if ids:
        yield close()


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Store the postings of every word of every text, some whole texts to a row.

    A NULL or empty text is kept with no words.  Repeated rows and repeated or
    NULL ids are kept as separate texts.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    id_kind = documents.schema[id_column].dataType
    arrow_id = to_arrow_type(id_kind)
    schema = StructType(
        [
            StructField("ids", ArrayType(id_kind)),
            StructField("lengths", ArrayType(LongType())),
            StructField("words", BinaryType()),
            StructField("ends", BinaryType()),
            StructField("positions", BinaryType()),
        ]
    )
    segments = documents.select(id_column, text_column).mapInArrow(
        lambda batches: _segments(batches, arrow_id), schema
    )
    return stored(
        documents.sparkSession,
        segments.withColumn("segment", F.monotonically_increasing_id()),
        "positional-index",
    )


def phrases_of(texts: list[str | None], length: int) -> list[tuple[int, np.ndarray]]:
    """Every run of ``length`` words of each text, with the text's number, as word hashes.

    A shorter text is one phrase; a text without words has none.
    """
    words = all_words(*text_bytes(pa.array(texts, pa.string())), NOT_ALPHANUMERIC, fold_case=True)
    found: dict[tuple[int, bytes], np.ndarray] = {}
    for number in np.unique(words.row):
        own = words.hash[words.row == number]
        for at in range(max(1, len(own) - length + 1)):
            phrase = own[at : at + length]
            found[int(number), phrase.tobytes()] = phrase
    return [(number, phrase) for (number, _), phrase in found.items()]


def _occurrences(phrase_lists: list[np.ndarray], slop: int) -> np.ndarray:
    """First positions of a phrase, given the postings of each of its words in order."""
    order = sorted(range(len(phrase_lists)), key=lambda k: len(phrase_lists[k]))
    starts = phrase_lists[order[0]].astype(np.int64) - order[0]
    for k in order[1:]:
        if not len(starts):
            break
        listed = phrase_lists[k].astype(np.int64)
        at = np.searchsorted(listed, starts + k - slop)
        inside = at < len(listed)
        starts, at = starts[inside], at[inside]
        starts = starts[listed[at] <= starts + k + slop]
    return starts


def search_segment(
    words: np.ndarray,
    ends: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
    phrases: list[tuple[int, np.ndarray]],
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of phrases in one segment: text, phrase's number, first word in the text.

    The fourth array holds the number of words of the phrase.
    """
    all_terms = np.concatenate([p for _, p in phrases]) if phrases else np.zeros(0, np.uint64)
    sizes = np.array([len(p) for _, p in phrases], np.int64)
    at = np.minimum(np.searchsorted(words, all_terms), max(len(words) - 1, 0))
    known = words[at] == all_terms if len(words) else np.zeros(len(all_terms), bool)
    bounds = np.r_[0, np.cumsum(sizes)]
    complete = np.flatnonzero(np.add.reduceat(known, bounds[:-1]) == sizes) if len(sizes) else []
    text_starts = np.r_[0, np.cumsum(lengths + 1)][:-1]
    found = [[], [], [], []]
    for k in complete:
        terms = at[bounds[k] : bounds[k + 1]]
        starts = _occurrences([positions[ends[t] : ends[t + 1]] for t in terms], slop)
        if len(starts):
            text = np.searchsorted(text_starts, np.maximum(starts, 0), "right") - 1
            starts = starts - text_starts[text]
            inside = (starts >= 0) & (starts + sizes[k] <= lengths[text])
            found[0].append(text[inside])
            found[1].append(np.full(inside.sum(), phrases[k][0]))
            found[2].append(starts[inside])
            found[3].append(np.full(inside.sum(), sizes[k]))
    return tuple(np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in found)


def _search(
    batches: Iterable[pa.RecordBatch], names: list[str | None], phrases: list[tuple[int, np.ndarray]], slop: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            ids = batch.column("ids")[k].values
            lengths = batch.column("lengths")[k].values.to_numpy()
            words, ends, positions = (
                np.frombuffer(batch.column(name)[k].as_buffer(), kind)
                for name, kind in (("words", np.uint64), ("ends", np.uint32), ("positions", np.uint32))
            )
            text, item, start, size = search_segment(words, ends, positions, lengths, phrases, slop)
            pairs = np.unique(np.stack([text, item]), axis=1)
            spans = np.unique(np.stack([text, start, start + size]), axis=1)
            texts = np.arange(len(lengths) + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(lengths), batch.column("segment")[k].as_py())),
                    pa.array(np.arange(len(lengths))),
                    ids,
                    pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(
                        np.searchsorted(pairs[0], texts).astype(np.int32),
                        pa.array([names[i] for i in pairs[1]], pa.string()),
                    ),
                    pa.ListArray.from_arrays(
                        np.searchsorted(spans[0], texts).astype(np.int32),
                        pa.StructArray.from_arrays(
                            [pa.array(spans[1]), pa.array(spans[2])], names=["first", "end"]
                        ),
                    ),
                ],
                names=["segment", "number", "id", "n_words", "items", "spans"],
            )


def _blocks(items: DataFrame, id_column: str, text_column: str) -> Iterator[list]:
    rows = items.select(F.col(id_column).cast("string"), text_column).toLocalIterator()
    while block := list(islice(rows, ITEMS_AT_ONCE)):
        yield block


def find_items(
    index: DataFrame,
    items: DataFrame,
    id_column: str = "item_id",
    text_column: str = "text",
    length: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Which indexed texts contain a phrase of an item, and where.

    A phrase is ``length`` consecutive words of an item, or the whole of a shorter
    item; items without words match nothing.  With ``slop`` above 0, each word of a
    phrase may stand up to that many words before or after its exact place.

    Returns one row per indexed text: ``id``, ``n_words``, ``items`` (distinct item
    ids as strings, NULL for an item without one) and ``spans`` (first word and the
    word after the last, counted from 0).  Items are searched for in blocks of a fixed
    size, so any number of them fits into memory.
    """
    kind = index.schema["ids"].dataType.elementType.simpleString()
    schema = (
        f"segment long, number long, id {kind}, n_words long, items array<string>,"
        " spans array<struct<first: long, end: long>>"
    )
    found = [
        index.mapInArrow(
            partial(
                _search,
                names=[row[0] for row in block],
                phrases=phrases_of([row[1] for row in block], length),
                slop=slop,
            ),
            schema,
        )
        for block in _blocks(items, id_column, text_column)
    ] or [index.mapInArrow(partial(_search, names=[], phrases=[], slop=slop), schema)]
    if len(found) > 1:
        merged = reduce(DataFrame.union, found).groupBy("segment", "number")
        found = [
            merged.agg(
                F.first("id").alias("id"),
                F.first("n_words").alias("n_words"),
                F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
                F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"),
            )
        ]
    return found[0].select("id", "n_words", F.array_distinct("items").alias("items"), "spans")


def words_covered(spans: Column) -> Column:
    """How many different words lie in any of the spans of a text."""
    positions = F.transform(spans, lambda s: F.sequence(s["first"], s["end"] - 1))
    return F.size(F.array_distinct(F.flatten(positions))).cast("long")


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Training texts with the benchmark items that they contain.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence),
    ``n_items``, ``items_sha256`` (of the sorted, comma-joined item ids) and
    ``contaminated``.
    """
    found = find_items(build_index(documents), benchmark)
    items = F.array_compact("items")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        words_covered(F.col("spans")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def run_benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents of a data folder."""
    return benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
