"""Join documents whose five-word shingles have a Jaccard similarity of 0.8 or more.

Every text gets a MinHash signature, cut into the labels of several prefix tries (an
LSH forest).  Texts that share a long prefix in some trie are compared first.  Then the
prefix is shortened until two texts just at the threshold meet with the target recall,
and only texts that are not yet in one class are compared again.  Texts are compared with
the first text of their trie node, which joins most copies cheaply.  Nodes that still hold
several classes are then compared all with all, in pairs of blocks of bounded size.  Each
link is verified on the shingles of the whole texts before it counts.  The links of a text
are counted within its class in the same blocks, so that the pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.components import connected_components
from shopledger.llm.storage import read_table, stored
from shopledger.llm.words import WHITE_SPACE, Words, all_words, find_words, hash_windows, mix, text_bytes
from shopledger.llm.worker_memory import returns_memory

SHINGLE_WORDS = 5
TREES = 16
LONGEST_PREFIX = 8
_BINS = TREES * LONGEST_PREFIX
_EMPTY = np.uint64(2**64 - 1)
#: Texts and characters of one block; two blocks are compared at a time.
BLOCK_TEXTS = 1_000
BLOCK_CHARACTERS = 8_000_000
_SHINGLES_AT_ONCE = 4_096


def shortest_prefix(similarity: float, recall: float) -> int:
    """The longest prefix at which texts of this similarity share a trie node with this probability."""
    reached = [p for p in range(1, LONGEST_PREFIX + 1) if 1 - (1 - similarity**p) ** TREES >= recall]
    return max(reached, default=1)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle; a shorter text is one shingle."""
    hashes = hash_windows(words.hash, SHINGLE_WORDS)
    row = words.row[: len(hashes)]
    whole = row == words.row[SHINGLE_WORDS - 1 :][: len(hashes)]
    rows, first, counts = np.unique(words.row, return_index=True, return_counts=True)
    short = counts < SHINGLE_WORDS
    extra = [hash_windows(words.hash[a : a + n], n)[0] for a, n in zip(first[short], counts[short])]
    return np.r_[row[whole], rows[short]], np.r_[hashes[whole], np.array(extra, np.uint64)]


def signatures(words: Words, first_row: int, rows: int) -> np.ndarray:
    """One-permutation MinHash of consecutive texts; texts without words get none (all empty)."""
    row, hashes = _shingles(words)
    shift = np.uint64(64 - (_BINS - 1).bit_length())
    out = np.full((rows, _BINS), _EMPTY)
    for low in range(0, rows, 1 << 12):
        own = (row >= first_row + low) & (row < first_row + low + (1 << 12))
        cell = (row[own] - first_row - low).astype(np.uint64) * np.uint64(_BINS) + (hashes[own] >> shift)
        keys = np.sort(cell << np.uint64(44) | (hashes[own] & np.uint64((1 << 44) - 1)))
        cells = keys >> np.uint64(44)
        first = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]][: len(keys)])
        out[low : low + (1 << 12)].reshape(-1)[cells[first].astype(np.int64)] = keys[first] & np.uint64((1 << 44) - 1)
    # Bins that no shingle fell into borrow from others, in an order fixed by the bin.
    filled = out != _EMPTY
    some = filled.any(axis=1)
    missing = ~filled & some[:, None]
    order = np.random.default_rng(1).integers(0, _BINS, (400, _BINS))
    for step in order:
        if not missing.any():
            break
        which, bins = np.nonzero(missing)
        source = step[bins]
        ready = filled[which, source]
        out[which[ready], bins[ready]] = out[which[ready], source[ready]]
        missing[which[ready], bins[ready]] = False
    which, bins = np.nonzero(missing)
    out[which, bins] = out[which, filled.argmax(axis=1)[which]]
    return out


def _trie_nodes(signature: np.ndarray, prefix: int) -> np.ndarray:
    """Keys of the trie nodes that hold each text at one depth, a column for each trie."""
    labels = signature.reshape(len(signature), TREES, LONGEST_PREFIX)
    keys = np.broadcast_to(np.arange(TREES, dtype=np.uint64), labels.shape[:2])
    for depth in range(prefix):
        keys = mix(keys * np.uint64(31) + labels[:, :, depth])
    return keys.view(np.int64)


@returns_memory
def _sign(batches: Iterable[pa.RecordBatch], prefixes: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for words in find_words(data, offsets, WHITE_SPACE):
            if not len(words.row):
                continue
            low, high = int(words.row[0]), int(words.row[-1]) + 1
            signature = signatures(words, low, high - low)
            has_words = signature[:, 0] != _EMPTY
            ids = batch.column(0).slice(low, high - low).filter(pa.array(has_words))
            nodes = [np.ascontiguousarray(_trie_nodes(signature[has_words], p)) for p in prefixes]
            bounds = np.arange(len(ids) + 1, dtype=np.int32) * TREES
            lists = [pa.ListArray.from_arrays(bounds, n.reshape(-1)) for n in nodes]
            yield pa.RecordBatch.from_arrays([ids, *lists], names=["text_id", "long", "short"])


def jaccard(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Similarity of the shingles of two text columns, row by row."""
    keys = []
    for column in (left, right):
        row, hashes = _shingles(all_words(*text_bytes(column), WHITE_SPACE))
        keys.append(np.unique(row.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16)))
    shared = np.intersect1d(*keys, assume_unique=True)
    sizes = [np.bincount((k >> np.uint64(48)).astype(np.int64), minlength=len(left)) for k in (*keys, shared)]
    return sizes[2] / np.maximum(sizes[0] + sizes[1] - sizes[2], 1)


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Similarity of the shingles of each text on the left (rows) and each on the right (columns)."""
    sides = []
    for column in (left, right):
        row, hashes = _shingles(all_words(*text_bytes(column), WHITE_SPACE))
        keys = np.unique(row.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16))
        sides.append(((keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), len(column)))
    common = np.intersect1d(sides[0][1], sides[1][1])
    shared = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, len(common), _SHINGLES_AT_ONCE):
        part = common[low : low + _SHINGLES_AT_ONCE]
        holds = []
        for row, hashes, texts in sides:
            at = np.minimum(np.searchsorted(part, hashes), len(part) - 1)
            found = part[at] == hashes
            holds.append(np.zeros((texts, len(part)), np.float32))
            holds[-1][row[found], at[found]] = 1
        shared += holds[0] @ holds[1].T
    sizes = [np.bincount(row, minlength=texts) for row, _, texts in sides]
    return shared.astype(float) / np.maximum(sizes[0][:, None] + sizes[1] - shared.astype(float), 1)


def _alike(blocks: pa.Table, similarity: float) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """The texts of two blocks, or of one block twice, and which of them are similar."""
    first, second = blocks.column("first")[0].as_py(), blocks.column("second")[0].as_py()
    block = blocks.column("block").to_numpy()
    left, right = (blocks.filter(pa.array(block == own)) for own in (first, second))
    alike = similarities(left.column("text").combine_chunks(), right.column("text").combine_chunks()) >= similarity
    if first == second:
        np.fill_diagonal(alike, False)
    return left, right, alike


def _joining_links(blocks: pa.Table, similarity: float) -> pa.Table:
    """Links between classes, as few as join all texts that similar pairs connect."""
    left, right, alike = _alike(blocks, similarity)
    alike &= left.column("class").to_numpy()[:, None] != right.column("class").to_numpy()
    new_left, new_right = alike.any(axis=1), alike.any(axis=0)
    links: list[tuple[int, int]] = []
    for start in np.flatnonzero(new_left):
        reached = [start] if new_left[start] else []
        new_left[start] = False
        while reached:
            a = reached.pop()
            for b in np.flatnonzero(alike[a] & new_right):
                new_right[b] = False
                more = np.flatnonzero(alike[:, b] & new_left)
                new_left[more] = False
                links += [(a, b), *((c, b) for c in more)]
                reached.extend(more)
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": left.column("text_id").take(pa.array(a)), "b": right.column("text_id").take(pa.array(b))})


def _partners(blocks: pa.Table, similarity: float) -> pa.Table:
    """How many texts of the other block, or of the same one, each text is similar to."""
    left, right, alike = _alike(blocks, similarity)
    found = [(left, alike.sum(axis=1))]
    if blocks.column("first")[0] != blocks.column("second")[0]:
        found.append((right, alike.sum(axis=0)))
    return pa.concat_tables([pa.table({"text_id": side.column("text_id"), "partners": pa.array(n)}) for side, n in found])


def _in_blocks(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Texts of each group in blocks, repeated so that every two blocks of a group meet once."""
    sized = members.join(texts.select("text_id", F.length("text").alias("size")), "text_id")
    needed = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_CHARACTERS)).cast("int")
    counted = members.join(sized.groupBy("group").agg(needed.alias("blocks")), "group")
    dealt = counted.withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    return met.select(
        *members.columns, "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")
    ).join(texts, "text_id")


def _verify(batches: Iterable[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 1000):
            part = batch.slice(low, 1000)
            alike = jaccard(part.column(2), part.column(3)) >= similarity
            yield part.select(["a", "b"]).filter(pa.array(alike))


def _with_leaders(nodes: DataFrame, column: str) -> DataFrame:
    """Pairs of a text and the first text of a trie node that holds both, with the number of such nodes."""
    members = nodes.select("text_id", F.explode(column).alias("node"))
    leaders = members.groupBy("node").agg(F.min("text_id").alias("leader"), F.count("*").alias("n"))
    pairs = members.join(leaders.where("n > 1").drop("n"), "node").where("text_id <> leader")
    return pairs.groupBy(F.col("text_id").alias("b"), F.col("leader").alias("a")).agg(F.count("*").alias("nodes"))


def _mixed_nodes(nodes: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of the trie nodes that hold several classes, and more than a first text and one other."""
    members = nodes.select("text_id", F.explode("short").alias("group"))
    members = members.join(classes.toDF("text_id", "class"), "text_id", "left")
    members = members.withColumn("class", F.coalesce("class", "text_id"))
    mixed = members.groupBy("group").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n"))
    return members.join(mixed.where("low <> high AND n > 2").select("group"), "group")


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    left = texts.select(F.col("text_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("text_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.select("a", "b").join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(partial(_verify, similarity=similarity), "a long, b long")


def near_duplicates(documents: DataFrame, similarity: float = 0.8, recall: float = 0.995) -> DataFrame:
    """Classes of near duplicates, one row per input row.

    Returns ``doc_id``, ``class_id`` (the smallest id in the class), ``n_links`` (all
    other texts of the class that the document's text is similar to) and ``n_copies`` (rows
    with the very same text).  Classes are connected through verified links.  NULL texts
    and texts without words belong to no class but their own, with no links or copies.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text")
    ids = stored(
        spark,
        texts.select("doc_id", F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("text_id")).alias("text_id")),
        "text-ids",
    )
    copies = ids.where("text_id IS NOT NULL").groupBy("text_id").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies")
    )
    prefixes = [LONGEST_PREFIX, shortest_prefix(similarity, recall)]
    signed = texts.select("text_id", "text").mapInArrow(
        partial(_sign, prefixes=prefixes), "text_id long, long array<long>, short array<long>"
    )
    nodes = stored(spark, signed.dropDuplicates(["text_id"]), "trie-nodes")

    near = stored(spark, _with_leaders(nodes, "long"), "near-pairs")
    far = stored(spark, _with_leaders(nodes, "short"), "far-pairs")
    involved = near.select("a", "b").union(far.select("a", "b"))
    involved = involved.select(F.explode(F.array("a", "b")).alias("text_id")).distinct()
    wanted = involved.join(copies, "text_id").select("text_id", F.col("first_id").alias("doc_id"))
    compared = stored(
        spark, texts.join(wanted, ["text_id", "doc_id"]).select("text_id", "text"), "compared-texts"
    )

    best = near.groupBy("b").agg(F.max(F.struct("nodes", "a"))["a"].alias("a"))
    links = stored(spark, _verified(best, compared, similarity), "links")
    classes = connected_components(links)
    apart = (
        far.join(classes.toDF("a", "class_a"), "a", "left")
        .join(classes.toDF("b", "class_b"), "b", "left")
        .where("coalesce(class_a, a) <> coalesce(class_b, b)")
    )
    links = stored(spark, links.union(_verified(apart, compared, similarity)).distinct(), "links")
    mixed = stored(spark, _mixed_nodes(nodes, connected_components(links)), "mixed-nodes")
    joining = _in_blocks(mixed, compared).groupBy("group", "first", "second").applyInArrow(
        lambda blocks: _joining_links(blocks, similarity), "a long, b long"
    )
    links = stored(spark, links.union(joining).distinct(), "links")
    classes = connected_components(links).toDF("text_id", "component")

    members = classes.select("text_id", F.col("component").alias("group"))
    partners = _in_blocks(members, compared).groupBy("group", "first", "second").applyInArrow(
        lambda blocks: _partners(blocks, similarity), "text_id long, partners long"
    )
    described = (
        copies.join(classes, "text_id", "left")
        .join(partners.groupBy("text_id").agg(F.sum("partners").alias("n_links")), "text_id", "left")
        .withColumn("component", F.coalesce("component", "text_id"))
    )
    named = described.groupBy("component").agg(F.min("first_id").alias("class_id"))
    described = described.join(named, "component").drop("component", "first_id")
    return ids.join(described, "text_id", "left").select(
        "doc_id",
        F.when(F.col("text_id").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
    )


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents of a data folder."""
    return near_duplicates(read_table(spark, root, "documents"))
