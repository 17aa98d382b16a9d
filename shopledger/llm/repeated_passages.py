"""Remove passages that an earlier document already holds.

A window is 13 consecutive words of one document.  A word goes if it lies in a window
whose words also occur in a row in a document with a smaller id.

1. *Confirm recurring passages.*  Each task hashes all windows of its documents.  The
   smallest five-word hash inside a window names the group of the window, so equal
   windows meet in one group while neighbouring windows travel together.  Runs that
   repeat within a task are settled there, which keeps a passage shared by a third of
   all documents from piling up in one group.
2. *Compile automata.*  Each task turns the recurring passages of its own documents
   into an Aho-Corasick automaton.  The automata are thus sharded like the documents:
   their number grows with the corpus, and every document is read once however many
   passages recur.
3. *Locate every occurrence* by streaming all documents through their automaton.

Grouping compares hashes of 96 bits.  The automata compare the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.storage import read_table
from shopledger.llm.words import WHITE_SPACE, Words, find_words, hash_windows, mix, text_bytes

WINDOW = 13
ANCHOR = 5
#: Words hashed at once, and characters of text behind one automaton.
WORDS_AT_ONCE = 1_000_000
AUTOMATON_CHARS = 2_000_000
#: Text behind one group of windows, which one task sorts in memory.
GROUP_BYTES = 16_000_000

_RUNS = {"docs": np.int64, "tags": np.int32, "starts": np.int32, "counts": np.int32, "anchors": np.uint64}
_GROUP_SCHEMA = "bucket int, " + ", ".join(f"{name} binary" for name in [*_RUNS, "prints"])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _runs(words: Words, docs: np.ndarray, tags: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Runs of neighbouring windows with a common anchor, and the hashes of all their windows."""
    windows = hash_windows(words.hash, WINDOW)
    anchors = _sliding_minimum(hash_windows(words.hash, ANCHOR), WINDOW - ANCHOR + 1)
    row = words.row[: len(windows)]
    at = np.flatnonzero(row == words.row[WINDOW - 1 :][: len(windows)])
    windows, anchors, row = windows[at], anchors[at], row[at]
    new = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])][: len(at)])
    text_first = np.searchsorted(words.row, row[new])
    runs = {
        "docs": docs[row[new]],
        "tags": tags[row[new]],
        "starts": (at[new] - text_first).astype(np.int32),
        "counts": np.diff(np.append(new, len(at))).astype(np.int32),
        "anchors": anchors[new],
    }
    return runs, windows


def _smallest(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each entry, the smallest document among the entries with its key."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(keys)])
    if not len(first):
        return docs
    least = np.minimum.reduceat(docs[order], first)
    out = np.empty_like(docs)
    out[order] = np.repeat(least, np.diff(np.append(first, len(keys))))
    return out


def _scatter(words: Words, docs: np.ndarray, tags: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Deal the windows of some documents out to groups, one row for each group."""
    if len(words.hash) < WINDOW:
        return
    runs, windows = _runs(words, docs, tags)
    bounds = np.r_[0, np.cumsum(runs["counts"])]
    sums = np.r_[np.uint64(0), np.cumsum(windows)]
    contents = mix(sums[bounds[1:]] - sums[bounds[:-1]] + runs["anchors"])
    settled = runs["docs"] > _smallest(contents, runs["docs"])
    for open_runs, by in ((True, runs["anchors"]), (False, runs["docs"].view(np.uint64))):
        bucket = (mix(by) % np.uint64(buckets)).astype(np.int32)
        order = np.flatnonzero(settled != open_runs)
        order = order[np.argsort(bucket[order], kind="stable")]
        if not len(order):
            continue
        bucket = bucket[order]
        part = {name: column[order] for name, column in runs.items()}
        counts = part["counts"]
        ends = np.cumsum(counts)
        inside = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
        prints = windows[np.repeat(bounds[order], counts) + inside].astype(np.uint32)
        first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        last = np.append(first[1:], len(bucket))
        columns = [[part[n][a:b].tobytes() for a, b in zip(first, last)] for n in _RUNS if n != "anchors"]
        columns.append([part["anchors"][a:b].tobytes() if open_runs else b"" for a, b in zip(first, last)])
        columns.append(
            [prints[ends[a] - counts[a] : ends[b - 1]].tobytes() if open_runs else b"" for a, b in zip(first, last)]
        )
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket[first]), *(pa.array(c, pa.binary()) for c in columns)],
            names=["bucket", *_RUNS, "prints"],
        )


def _scatter_all(batches: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, tags = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        data, offsets = text_bytes(batch.column(2))
        held: list[Words] = []
        for part in find_words(data, offsets, WHITE_SPACE):
            held.append(part)
            if sum(len(p.hash) for p in held) >= WORDS_AT_ONCE:
                yield from _scatter(_joined(held), docs, tags, buckets)
                held = []
        if held:
            yield from _scatter(_joined(held), docs, tags, buckets)


def _joined(parts: list[Words]) -> Words:
    return Words(
        *(np.concatenate([getattr(p, name) for p in parts]) for name in ("row", "start", "end", "hash"))
    )


def _recurring(group: pa.Table) -> pa.Table:
    """Spans of words that recur after their first document, for one group of windows."""
    rows = {name: group.column(name).to_pylist() for name in [*_RUNS, "prints"]}
    is_open = [bool(x) for x in rows["anchors"]]

    def column(name: str, kind: type, wanted: bool) -> np.ndarray:
        return np.frombuffer(b"".join(x for x, o in zip(rows[name], is_open) if o == wanted), kind)

    runs = {name: column(name, kind, True) for name, kind in _RUNS.items()}
    counts = runs["counts"]
    run = np.repeat(np.arange(len(counts)), counts)
    keys = mix(mix(runs["anchors"])[run] + column("prints", np.uint32, True).astype(np.uint64))
    docs = runs["docs"][run]
    again = docs > _smallest(keys, docs)
    at = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts) + runs["starts"][run]
    new = again & ~np.r_[False, again[:-1] & (run[1:] == run[:-1])][: len(run)]
    end = again & ~np.r_[again[1:] & (run[1:] == run[:-1]), False][: len(run)]
    settled = {name: column(name, kind, False) for name, kind in _RUNS.items() if name != "anchors"}
    return pa.table(
        {
            "doc_id": np.r_[docs[new], settled["docs"]],
            "tag": np.r_[runs["tags"][run[new]], settled["tags"]],
            "first": np.r_[at[new], settled["starts"]].astype(np.int64),
            "end": np.r_[at[end], settled["starts"] + settled["counts"] - 1].astype(np.int64) + WINDOW,
        }
    )


def recurring_spans(texts: DataFrame) -> DataFrame:
    """Spans of words (``first``, ``end``) that also occur in a document with a smaller id.

    ``texts`` has ``doc_id``, ``tag`` (tells rows with the same id apart) and ``text``.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // GROUP_BYTES))
    scattered = texts.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(
        partial(_scatter_all, buckets=buckets), _GROUP_SCHEMA
    )
    return scattered.groupBy("bucket").applyInArrow(
        _recurring, "doc_id long, tag int, first long, end long"
    )


def _merged(spans: list[int]) -> Iterator[tuple[int, int]]:
    """Join spans (first << 32 | end) that overlap or touch."""
    first = end = -1
    for code in sorted(spans):
        a, b = code >> 32, code & 0xFFFFFFFF
        if a > end:
            if end > first:
                yield first, end
            first, end = a, b
        end = max(end, b)
    if end > first:
        yield first, end


def _strip(documents: list[tuple[int | None, str, list[int]]]) -> Iterator[tuple[int, int, str]]:
    """Word count, removed words and kept text of documents that share one automaton."""
    automaton = ahocorasick.Automaton()
    streams = []
    for doc_id, text, spans in documents:
        words = text.encode().split()
        streams.append((doc_id, words, b" ".join([b"", *words, b""]).decode()))
        for first, end in _merged(spans):
            passage = b" ".join([b"", *words[first:end], b""]).decode()
            # A passage counts as repeated from the earliest document found to repeat it.
            since, _ = automaton.get(passage, (doc_id, 0))
            automaton.add_word(passage, (min(since, doc_id), end - first))
    if len(automaton):
        automaton.make_automaton()
    for doc_id, words, stream in streams:
        found = [
            (end, length)
            for end, (since, length) in (automaton.iter(stream) if len(automaton) else ())
            if doc_id is not None and doc_id >= since
        ]
        if not found:
            yield len(words), 0, stream[1:-1]
            continue
        spaces = np.cumsum(np.frombuffer(stream.encode("utf-32-le"), np.uint32) == 32)
        marks = np.zeros(len(words) + 1, np.int64)
        ends, lengths = np.array(found).T
        after = spaces[ends] - 1
        np.add.at(marks, after - lengths, 1)
        np.add.at(marks, after, -1)
        gone = np.cumsum(marks[:-1]) > 0
        kept = b" ".join(words[k] for k in np.flatnonzero(~gone)).decode()
        yield len(words), int(gone.sum()), kept


def _strip_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush() -> pa.RecordBatch:
        counts, removed, kept = zip(*_strip(held))
        ids = pa.array([d for d, _, _ in held], pa.int64())
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "n_removed", "text"],
        )

    held, size = [], 0
    for batch in batches:
        for doc_id, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
            held.append((doc_id, text or "", spans or []))
            size += len(text or "")
            if size >= AUTOMATON_CHARS:
                yield flush()
                held, size = [], 0
    if held:
        yield flush()


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Documents without the words that an earlier document already holds.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (kept words, joined by one
    space), one row per input row.  NULL and empty texts have no words.  A document
    without an id is kept whole and takes nothing from others; documents that share an
    id take nothing from each other.
    """
    tag = F.xxhash64("text").bitwiseAND(0x7FFFFFFF).cast("int")
    texts = documents.select(F.col("doc_id").cast("long"), tag.alias("tag"), "text")
    spans = recurring_spans(texts).groupBy("doc_id", "tag").agg(
        F.collect_set(F.shiftleft("first", 32) + F.col("end")).alias("spans")
    )
    return (
        texts.join(spans, ["doc_id", "tag"], "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_strip_all, "doc_id long, n_words long, n_removed long, text string")
    )


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from each document of a data folder, with a digest of what is kept."""
    return remove_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
