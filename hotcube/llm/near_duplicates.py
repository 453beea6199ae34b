"""Near-duplicate documents: exact Jaccard join on word shingles, grouped by prefix.

Shingles are ordered from rare to common. Two sets with a similarity of 0.8
or more must then share a shingle among the first fifth of each (the
prefix), so only documents meeting in a prefix shingle are compared:

1. Equal sets collapse into one class, and classes with the same prefix and
   size into one group; only groups enter the shuffle on prefix shingles.
2. Under each shingle, the group whose shingle stands nearest the start of
   its prefix (the copy with the fewest rare shingles of its own) is the
   pivot. Every member of every group is verified against the pivot, so a
   large group of near copies costs one comparison each, not all pairs.
3. Where documents of different components still meet under a shingle,
   all their pairs that can reach the threshold are verified too. Pairs inside
   one component need no test, so no component is ever lost or split.

Verification compares the word sequences themselves, not hashes. Before texts are fetched,
small bit maps of the sets drop most pairs that merely share a few paragraphs: where they
differ in many bits, the sets differ in at least as many shingles.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm.textarrays import PrefixHash, ascii_lower, mix, text_slices, words
from hotcube.operators.components import connected_components
from hotcube.session import discard, stored
from hotcube.sources.tables import read_table

#: Words in a shingle.
SHINGLE = 5
#: Similarity in hundredths from which two documents are linked.
PERCENT = 80
#: Cells of the hashed shingle counts that order shingles from rare to common.
COUNT_CELLS = 1 << 22
#: Bits of the map that tells sets apart; bit ``i`` says whether an odd number of shingles falls on it.
BITS = 1024
_BLOCKS = 64
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    data = ascii_lower(data)
    starts, ends, first = words(data, offsets)
    hashes = PrefixHash(data).digests(starts, ends)
    weight = [np.uint64(pow(0xD6E8FEB86659FD93, j + 1, 2**64)) for j in range(size)]
    n = max(len(hashes) - size + 1, 0)
    rolled = np.zeros(n, np.uint64)
    for j in range(size):
        rolled += hashes[j : j + n] * weight[j]
    rolled = mix(rolled)
    for lo, hi in zip(first[:-1], first[1:]):
        if hi - lo >= size:
            yield np.unique(rolled[lo : hi - size + 1])
        else:
            short = (hashes[lo:hi] * np.array(weight[: hi - lo], np.uint64)).sum(dtype=np.uint64)
            yield mix(np.full(min(1, hi - lo), short + np.uint64(hi - lo), np.uint64))


def _shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """Documents per hashed shingle, as levels (log2) of a table of fixed size."""
    width = COUNT_CELLS // _BLOCKS

    def count(batches):
        cells = np.zeros(COUNT_CELLS, np.int32)
        for _, data, offsets in text_slices(batches):
            for found in _shingles(data, offsets, size):
                cells[(found % np.uint64(COUNT_CELLS)).astype(np.int64)] += 1
        for i in range(_BLOCKS):
            part = cells[i * width : (i + 1) * width]
            if part.any():
                yield pa.RecordBatch.from_pydict({"block": [i], "cells": [zlib.compress(part.tobytes(), 1)]})

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(zlib.decompress(packed.as_py()), np.int32)
                total[i] = total.get(i, np.zeros(width, np.int64)) + part
        for i, part in total.items():
            level = np.frexp(part.astype(np.float64))[1].astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"block": [i], "cells": [level.tobytes()]})

    schema = "block long, cells binary"
    levels = np.zeros(COUNT_CELLS, np.uint8)
    parts = docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    for i, part in parts.collect():
        levels[i * width : (i + 1) * width] = np.frombuffer(part, np.uint8)
    return levels


def _sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: set size, digests of the set and of its prefix, and the prefix, rarest first."""
    levels = docs.sparkSession.sparkContext.broadcast(_shingle_counts(docs, size))

    def sets(batches):
        level = levels.value
        salt = np.uint64(0x2545F4914F6CDD1D)
        for rows, data, offsets in text_slices(batches):
            out = {k: [] for k in ("n_shingles", "d1", "d2", "p", "prefix", "bits")}
            for found in _shingles(data, offsets, size):
                n = len(found)
                keep = n - (n * percent + 99) // 100 + 1 if n else 0
                order = np.argsort(level[(found % np.uint64(COUNT_CELLS)).astype(np.int64)], kind="stable")
                prefix = found[order[:keep]]
                out["n_shingles"].append(n)
                out["d1"].append(found.sum(dtype=np.uint64).astype(np.int64))
                out["d2"].append(mix(found ^ salt).sum(dtype=np.uint64).astype(np.int64))
                out["p"].append(mix(prefix ^ salt).sum(dtype=np.uint64).astype(np.int64))
                out["prefix"].append(prefix.astype(np.int64))
                odd = np.bincount((found >> np.uint64(32)).astype(np.int64) % BITS, minlength=BITS) & 1
                out["bits"].append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").cast(pa.int64()),
                    pa.array(out["n_shingles"], pa.int64()),
                    *(pa.array(out[k], pa.int64()) for k in ("d1", "d2", "p")),
                    *(pa.array(out[k], pa.list_(pa.int64())) for k in ("prefix", "bits")),
                ],
                names=["doc_id", *out],
            )

    schema = "doc_id long, n_shingles long, d1 long, d2 long, p long, prefix array<long>, bits array<long>"
    return docs.select("doc_id", "text").mapInArrow(sets, schema)


def _with_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by shingle and place: those of shingles with two documents or more, with the first as pivot.

    A shingle's first row waits until the second arrives, so memory does not
    depend on how many documents share a shingle.
    """
    names = ["token", "doc", "n", "at", "members", "pivot", "pivot_n", "pivot_at"]
    first = None  # the row that opened the current shingle
    waiting = False
    for batch in batches:
        cols = np.stack([batch.column(c).to_numpy() for c in ("token", "doc", "n", "at", "members")])
        if first is not None:
            cols = np.concatenate([first[:, None], cols], axis=1)
        opens = np.r_[True, cols[0, 1:] != cols[0, :-1]]
        start = np.flatnonzero(opens)[np.cumsum(opens) - 1]
        several = np.bincount(start, minlength=len(start))[start] > 1
        keep = several | (cols[4] > 1)
        if first is not None and not waiting:
            keep[0] = False  # already given out
        last = start[-1]
        single = last == len(start) - 1 and not (last == 0 and first is not None and not waiting)
        waiting = bool(single and cols[4, last] <= 1)
        first = cols[:, last].copy()
        out = np.concatenate([cols, cols[1:4, start]])[:, keep]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], names=names)


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of ``classes`` whose texts reach the similarity."""

    def shingles(text: str | None) -> set:
        found = (text or "").encode().translate(_LOWER).split()
        return set(zip(*(found[i:] for i in range(size)))) if len(found) >= size else {tuple(found)}

    def check(batches):
        for batch in batches:
            keep, last, known = [], None, set()
            for a, b in zip(batch.column("text_a"), batch.column("text_b")):
                b = b.as_py()
                if b != last:
                    last, known = b, shingles(b)
                other = shingles(a.as_py())
                both = len(known & other)
                keep.append(100 * both >= percent * (len(known) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    for end in "ba":
        pairs = pairs.join(classes.select(F.col("doc").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("bits").alias(f"bits_{end}")), end)
    differ = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    pairs = pairs.where((100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).select("a", "b")
    texts = docs.select("doc_id", "text")
    pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _can_reach(n: str, at: str, m: str, bt: str, percent: int) -> str:
    """Whether sets of n and m shingles, first shared at places ``at`` and ``bt``, can be similar enough."""
    return f"{100 + percent} * least({n} - {at}, {m} - {bt}) >= {percent} * ({n} + {m})"


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links; a document is
    linked to those whose set of distinct ``size``-word shingles has a Jaccard
    similarity of ``percent`` hundredths or more. Words are separated by ASCII
    white space, A-Z count as lower case, and a text of fewer words is one
    shingle. A NULL or blank text has no shingles and stands alone. Rows
    repeating a ``doc_id`` must repeat its text; they are repeated in the result.
    A row without a ``doc_id`` links nothing and has no component. Other columns are
    ignored; no documents give no rows.
    """
    sets = stored(_sets(docs, size, percent))
    some = sets.where("n_shingles > 0 and doc_id is not null")
    classes = stored(some.groupBy("d1", "d2", "n_shingles", "p").agg(F.min("doc_id").alias("doc"), F.any_value("bits").alias("bits")))
    groups = classes.groupBy("p", "n_shingles").agg(F.min("doc").alias("head"), F.count("*").alias("members"))
    members = classes.join(groups, ["p", "n_shingles"]).select("head", "doc", "members")
    members = stored(members)
    heads = members.where("head = doc").select("doc", "members")
    rows = (
        some.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "prefix")
        .dropDuplicates(["doc"])
        .join(heads, "doc")
        .select("doc", "n", "members", F.posexplode("prefix").alias("at", "token"))
        .select("token", "doc", "n", F.col("at").cast("long").alias("at"), "members")
    )
    met = stored(
        rows.repartition("token")
        .sortWithinPartitions("token", F.col("at") / F.col("n"), "doc")
        .mapInArrow(
            _with_pivot,
            "token long, doc long, n long, at long, members long, pivot long, pivot_n long, pivot_at long",
        )
    )
    to_pivot = (
        met.where(_can_reach("n", "at", "pivot_n", "pivot_at", percent))
        .select(F.col("doc").alias("head"), "pivot")
        .distinct()
        .join(members, "head")
        .where("doc <> pivot")
        .select(F.col("doc").alias("a"), F.col("pivot").alias("b"))
    )
    links = stored(_verified(to_pivot, classes, docs, size, percent))
    found = stored(connected_components(links))

    # Documents of different components that meet under a shingle: all pairs still possible.
    placed = (
        met.select("token", F.col("doc").alias("head"), "n", "at")
        .join(members.select("head", "doc"), "head")
        .join(found.withColumnRenamed("id", "doc"), "doc", "left")
        .select("token", "doc", "n", "at", F.coalesce("component", "doc").alias("component"))
    )
    placed = stored(placed)
    mixed = placed.groupBy("token").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    open_ = placed.join(mixed.where("lo < hi").select("token"), "token")
    x, y = (open_.select("token", *(F.col(c).alias(f"{s}_{c}") for c in ("doc", "n", "at", "component"))) for s in "xy")
    rest = (
        x.join(y, "token")
        .where("x_doc < y_doc and x_component <> y_component")
        .where(_can_reach("x_n", "x_at", "y_n", "y_at", percent))
        .select(F.col("x_doc").alias("a"), F.col("y_doc").alias("b"))
        .distinct()
    )
    more = stored(_verified(rest, classes, docs, size, percent))
    discard(met, members, placed)
    # The second pass joins whole components, so only their links have to be followed again.
    joined = connected_components(links.unionByName(more)) if not more.isEmpty() else found
    discard(links, more)

    key = ["d1", "d2", "n_shingles", "p"]
    named = classes.join(joined.withColumnRenamed("id", "doc"), "doc", "left")
    named = named.select(*key, F.coalesce("component", "doc").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sets.join(named, key, "left").select("doc_id", "n_shingles", component.alias("component_id"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Component of near duplicates of every document of the table."""
    return near_duplicates(read_table(spark, tables, "documents"))


def one_of_each(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with all columns and only the smallest ``doc_id`` of each group of near duplicates.

    A ``doc_id`` stays once; rows without one are not compared and stay.
    """
    first = near_duplicates(docs, size, percent).where("doc_id = component_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))
