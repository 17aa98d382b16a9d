"""How differently the sources of each language use words.

Term frequencies come from a single pass over the texts.  Each task indexes a block of texts
in memory and writes it out as runs, one per shard of the terms, each sorted by term.  The
runs of a shard are then merged with a heap into one posting per term: how often each source
uses it.  Terms in too few documents go.

Two sources are compared over all terms of their language, also those neither uses.  As most
sources lack most terms, their difference starts from the value for terms that both lack.
Corrections for the terms that one has, and then for those both have, make it exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.storage import read_table, stored
from shopledger.llm.words import all_words, text_bytes

#: Every ASCII character but letters.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: A block is indexed once it holds this many bytes of text.
BLOCK_BYTES = 16 << 20
#: Terms per output batch of a merge.
TERMS_AT_ONCE = 20_000
#: Shares are whole numbers of billionths.
SCALE = 1_000_000_000

RUNS = "shard int, lang string, sources array<string>, terms array<string>, source array<int>, documents array<long>, uses array<long>"
POSTINGS = "lang string, term string, sources array<string>, uses array<long>"


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts between byte positions, A-Z as a-z."""
    sizes = ends - starts
    offsets = np.append(0, np.cumsum(sizes))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    text = data[at]
    text = text + np.where((text >= 65) & (text <= 90), 32, 0).astype(np.uint8)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def _index_block(block: pa.Table, shards: int) -> Iterator[pa.RecordBatch]:
    """Postings of some whole texts: one sorted run for each shard and language."""
    groups = block.select(["lang", "source"]).group_by(["lang", "source"]).aggregate([])
    langs, sources = groups["lang"].to_pylist(), groups["source"].to_pylist()
    number = {pair: i for i, pair in enumerate(zip(langs, sources))}
    own = np.array([number[p] for p in zip(block["lang"].to_pylist(), block["source"].to_pylist())], np.int64)
    data, offsets = text_bytes(block["text"].combine_chunks())
    words = all_words(data, offsets, NOT_LETTERS, fold_case=True)
    if not len(words.hash):
        return
    _, first, term = np.unique(words.hash, return_index=True, return_inverse=True)
    terms = _spans(data, words.start[first], words.end[first])
    rank = np.empty(len(terms), np.int64)
    rank[pc.sort_indices(terms).to_numpy()] = np.arange(len(terms))
    # Words come in the order of their texts, so a stable sort keeps each text's words together.
    key = rank[term] * len(langs) + own[words.row]
    order = np.argsort(key, kind="stable")
    key, row, term = key[order], words.row[order], term[order]
    new = np.r_[True, key[1:] != key[:-1]]
    begin = np.flatnonzero(new)
    new_text = new | np.r_[True, row[1:] != row[:-1]]
    uses = np.diff(np.append(begin, len(key)))
    documents = np.add.reduceat(new_text.astype(np.int64), begin)
    term, group = term[begin], key[begin] % len(langs)
    shard = (words.hash[first][term] % np.uint64(shards)).astype(np.int64)
    lang_names = sorted(set(langs))
    lang = np.array([lang_names.index(x) for x in langs])[group]
    run = shard * len(lang_names) + lang
    order = np.argsort(run, kind="stable")
    borders = np.append(np.flatnonzero(np.r_[True, np.diff(run[order]) != 0]), len(run))
    lists = pa.array(borders, pa.int32())
    at = run[order][borders[:-1]]
    columns = [
        pa.array(at // len(lang_names), pa.int32()),
        pa.array([lang_names[i] for i in at % len(lang_names)], pa.string()),
        pa.array([sources] * len(at), pa.list_(pa.string())),
        pa.ListArray.from_arrays(lists, terms.take(pa.array(term[order]))),
        pa.ListArray.from_arrays(lists, pa.array(group[order], pa.int32())),
        pa.ListArray.from_arrays(lists, pa.array(documents[order])),
        pa.ListArray.from_arrays(lists, pa.array(uses[order])),
    ]
    yield pa.RecordBatch.from_arrays(columns, names=["shard", "lang", "sources", "terms", "source", "documents", "uses"])


def _runs(batches: Iterable[pa.RecordBatch], shards: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = min(int(np.searchsorted(sizes, before + block_bytes - size)) + 1, batch.num_rows)
            held.append(batch.slice(start, end - start))
            size += int(sizes[end - 1] - before)
            start = end
            if size >= block_bytes:
                yield from _index_block(pa.Table.from_batches(held), shards)
                held, size = [], 0
    if held:
        yield from _index_block(pa.Table.from_batches(held), shards)


def _entries(run: dict) -> Iterator[tuple[str, str, int, int]]:
    names = run["sources"]
    return zip(run["terms"], map(names.__getitem__, run["source"]), run["documents"], run["uses"])


def _merge_runs(shard: pa.Table, least_documents: int) -> Iterator[pa.RecordBatch]:
    """One posting for each term of a shard and language that enough documents use."""
    lang = shard["lang"][0].as_py()
    merged = heapq.merge(*map(_entries, shard.select(["sources", "terms", "source", "documents", "uses"]).to_pylist()), key=itemgetter(0))
    terms, sources, uses = [], [], []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [
                pa.array([lang] * len(terms), pa.string()),
                pa.array(terms, pa.string()),
                pa.array(sources, pa.list_(pa.string())),
                pa.array(uses, pa.list_(pa.int64())),
            ],
            names=["lang", "term", "sources", "uses"],
        )

    for term, entries in groupby(merged, itemgetter(0)):
        counts, documents = {}, 0
        for _, source, found_in, used in entries:
            counts[source] = counts.get(source, 0) + used
            documents += found_in
        if documents >= least_documents:
            terms.append(term)
            sources.append(list(counts))
            uses.append(list(counts.values()))
        if len(terms) >= TERMS_AT_ONCE:
            yield batch()
            terms, sources, uses = [], [], []
    if terms:
        yield batch()


def term_postings(documents: DataFrame, least_documents: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``lang``, ``term``, and how often (``uses``) each of its ``sources`` uses the term."""
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # As many shards as input splits: both grow with the texts, so a shard does not.
    shards = max(texts.rdd.getNumPartitions(), 8)
    runs = texts.mapInArrow(partial(_runs, shards=shards, block_bytes=block_bytes), RUNS)

    def merge(table: pa.Table) -> pa.Table:
        schema = pa.schema(
            [("lang", pa.string()), ("term", pa.string()), ("sources", pa.list_(pa.string())), ("uses", pa.list_(pa.int64()))]
        )
        return pa.Table.from_batches(_merge_runs(table, least_documents), schema)

    return runs.groupBy("shard", "lang").applyInArrow(merge, POSTINGS)


def _share(uses: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, at least 1; exact for any count."""
    top = (uses.cast("decimal(20,0)") + 2) * SCALE
    return F.call_function("div", top, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _shares(uses: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``_share`` for whole columns; long division in steps of 1000 stays within 64 bits."""
    result, rest = np.zeros(len(uses), np.int64), uses + 2
    for _ in range(3):
        rest = rest * 1000
        result, rest = result * 1000 + rest // total, rest % total
    return result + 1


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _shared_terms(batches: Iterable[pa.RecordBatch], groups: list[tuple[str, str, int]]) -> Iterator[pa.RecordBatch]:
    """Corrections for terms that two sources both use, summed over each batch."""
    number = {(lang, source): i for i, (lang, source, _) in enumerate(groups)}
    weight = np.array([w for _, _, w in groups], np.int64)
    lacking = _shares(np.zeros(len(groups), np.int64), weight)
    for batch in batches:
        lists = batch.column("sources")
        sizes = pc.list_value_length(lists).to_numpy()
        term = np.repeat(np.arange(len(sizes)), sizes)
        langs = np.repeat(np.array(batch.column("lang").to_pylist(), object), sizes)
        group = np.fromiter(map(number.__getitem__, zip(langs, lists.flatten().to_pylist())), np.int64, len(term))
        share = _shares(batch.column("uses").flatten().to_numpy(), weight[group])
        sums: dict[int, int] = {}
        for distance in range(1, int(sizes.max(initial=0))):
            a = np.flatnonzero(term[distance:] == term[:-distance])
            b = a + distance
            a, b = np.where(group[a] < group[b], a, b), np.where(group[a] < group[b], b, a)
            p, q, p0, q0 = share[a], share[b], lacking[group[a]], lacking[group[b]]
            change = _differences(p, q) - _differences(p, q0) - _differences(p0, q) + _differences(p0, q0)
            codes, pair = np.unique(group[a] * len(groups) + group[b], return_inverse=True)
            added = np.zeros(len(codes), np.int64)
            np.add.at(added, pair, change)
            for code, value in zip(codes.tolist(), added.tolist()):
                sums[code] = sums.get(code, 0) + value
        a, b = np.divmod(np.array(list(sums), np.int64), max(len(groups), 1))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([groups[i][0] for i in a], pa.string()),
                pa.array([groups[i][1] for i in a], pa.string()),
                pa.array([groups[i][1] for i in b], pa.string()),
                pa.array(list(sums.values()), pa.int64()),
            ],
            names=["lang", "source", "item", "value"],
        )


def source_divergence(
    documents: DataFrame, least_documents: int = 10, top_terms: int = 10, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Differences between the sources of each language, and the terms each overuses.

    A term is a run of letters, A-Z as a-z; every non-ASCII character counts as a letter.
    NULL in ``text``, ``lang`` and ``source`` reads as an empty text; repeated rows count as
    often as they occur; other columns play no part.  Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``:

    * part ``pair``: the difference to every other source of the language, largest first;
    * part ``term``: the ``top_terms`` terms that stand out most against the whole language.

    The table of sources is sent to every task.  It is small beside the result, which has a
    row for each pair of them.
    """
    spark = documents.sparkSession
    postings = stored(spark, term_postings(documents, least_documents, block_bytes), "postings")
    terms = postings.groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum(F.aggregate("uses", F.lit(0).cast("long"), lambda a, x: a + x)).alias("lang_total")
    )
    uses = postings.select("lang", F.explode(F.arrays_zip("sources", "uses")).alias("use")).select(
        "lang", F.col("use.sources").alias("source"), F.col("use.uses").alias("uses")
    )
    # How many terms a source uses once, twice and so on: all that its terms alone contribute.
    levels = stored(spark, uses.groupBy("lang", "source", "uses").agg(F.count("*").alias("n")), "levels")
    groups = (
        documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")))
        .distinct()
        .join(levels.groupBy("lang", "source").agg(F.sum(F.col("uses") * F.col("n")).alias("total")), ["lang", "source"], "left")
        .join(terms, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
    )
    groups = stored(spark, groups, "sources")
    weights = [(r.lang, r.source, r.total + 2 * r.terms) for r in groups.where("terms > 0").toLocalIterator()]

    none = F.lit(0)
    other = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("item_total"))
    lacking, item_lacking = (_share(none, F.col(c), F.col("terms")) for c in ("total", "item_total"))
    pairs = groups.join(other, "lang").where("source != item")
    both_lack = pairs.select(
        "lang", "source", "item",
        F.when(F.col("terms") > 0, F.col("terms") * _difference(lacking, item_lacking)).otherwise(0).alias("value"),
    )
    used = _share(F.col("uses"), F.col("total"), F.col("terms"))
    one_has = (
        pairs.join(levels, ["lang", "source"])
        .groupBy("lang", "source", "item")
        .agg(F.sum(F.col("n") * (_difference(used, item_lacking) - _difference(lacking, item_lacking))).alias("value"))
    )
    both_have = postings.mapInArrow(
        partial(_shared_terms, groups=weights), "lang string, source string, item string, value long"
    )
    changes = one_has.union(both_have)
    turned = changes.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    differences = (
        both_lack.union(changes).union(turned).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    ).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    in_lang = F.aggregate("uses", F.lit(0).cast("long"), lambda a, x: a + x)
    standing_out = (
        postings.select("lang", "term", in_lang.alias("lang_uses"), F.explode(F.arrays_zip("sources", "uses")).alias("use"))
        .select("lang", "term", "lang_uses", F.col("use.sources").alias("source"), F.col("use.uses").alias("uses"))
        .join(groups, ["lang", "source"])
        .select(
            "lang", "source", F.col("term").alias("item"),
            used.alias("p"), _share(F.col("lang_uses"), F.col("lang_total"), F.col("terms")).alias("q"),
        )
        .where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), "item", _difference(F.col("p"), F.col("q")).alias("value"))
    )
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [f.withColumn("rank", F.row_number().over(best)) for f in (differences, standing_out)]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top_terms))


def run_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Compare the sources of all documents of a data folder."""
    return source_divergence(read_table(spark, root, "documents"))
