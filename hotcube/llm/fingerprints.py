"""Fingerprints of documents that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table of paragraph digests: every
digest is added to three cells, each with a count, an XOR of digests and an XOR of
their checks. Subtracting two tables leaves only the digests that differ, which
peeling recovers one by one from cells holding a single digest. When too many
differ for the table's size, the comparison is repeated with tables twice as large.

Paragraphs end at a line break, and long ones also after about eight words, at words
chosen by their hash, so an insertion moves no later boundary.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm.textarrays import PrefixHash, mix, text_slices, words
from hotcube.sources.tables import read_table

#: Cells in each of the three parts of a fingerprint's table.
CELLS = 8
#: Words in a paragraph piece, on average.
PIECE = 8


def paragraph_digests(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, digest) of the distinct paragraph pieces; the pieces cover every byte of a text."""
    starts, ends, _ = words(data, offsets)
    hashes = PrefixHash(data)
    cut = hashes.digests(starts, ends) % np.uint64(PIECE) == 0
    line = np.cumsum(np.r_[0, data == ord("\n")])
    if len(starts) > 1:
        cut[:-1] |= line[starts[1:]] > line[ends[:-1]]
    following = np.r_[starts[1:], len(data)]
    bounds = np.unique(np.r_[following[cut], offsets]) if len(data) else np.zeros(0, np.int64)
    if len(bounds) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = np.searchsorted(offsets, bounds[:-1], "right") - 1
    digest = hashes.digests(bounds[:-1], bounds[1:])
    order = np.lexsort((digest, text))
    text, digest = text[order], digest[order]
    once = np.r_[True, (text[1:] != text[:-1]) | (digest[1:] != digest[:-1])]
    return text[once], digest[once]


class Tables:
    """One lookup table per text, with ``cells`` cells in each of three parts."""

    def __init__(self, texts: int, cells: int):
        self.cells = cells
        self.count = np.zeros(texts * 3 * cells, np.int32)
        self.keys = np.zeros(texts * 3 * cells, np.uint64)
        self.checks = np.zeros(texts * 3 * cells, np.uint32)

    def add(self, text: np.ndarray, digest: np.ndarray, sign) -> None:
        check = self._check(digest)
        for part in range(3):
            place = mix(digest + np.uint64(part + 1)) % np.uint64(self.cells)
            at = (text * 3 + part) * self.cells + place.astype(np.int64)
            np.add.at(self.count, at, sign)
            np.bitwise_xor.at(self.keys, at, digest)
            np.bitwise_xor.at(self.checks, at, check)

    @staticmethod
    def _check(digest: np.ndarray) -> np.ndarray:
        return (mix(digest ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, digest, sign) of what the tables hold, and which tables were emptied.

        A cell of several digests may look like one of a single digest. It hardly ever lies where that digest
        belongs, and as each pass empties a cell at least, the passes are limited to the number of cells.
        """
        width = 3 * self.cells
        found = []
        part, place = np.divmod(np.arange(len(self.count)) % width, self.cells)
        for _ in range(width):
            belongs = mix(self.keys + (part + 1).astype(np.uint64)) % np.uint64(self.cells) == place.astype(np.uint64)
            single = np.flatnonzero((np.abs(self.count) == 1) & (self.checks == self._check(self.keys)) & belongs)
            if not len(single):
                break
            text, digest, sign = single // width, self.keys[single], self.count[single]
            order = np.lexsort((digest, text))
            text, digest, sign = text[order], digest[order], sign[order]
            once = np.r_[True, (text[1:] != text[:-1]) | (digest[1:] != digest[:-1])]
            found.append((text[once], digest[once], sign[once]))
            self.add(text[once], digest[once], -sign[once])
        left = (self.count != 0) | (self.keys != 0) | (self.checks != 0)
        empty = ~left.reshape(-1, width).any(1)
        parts = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, t) for t in (np.int64, np.uint64, np.int32)]
        return *parts, empty

    def packed(self) -> list[str]:
        rows = [x.reshape(-1, 3 * self.cells) for x in (self.count, self.keys, self.checks)]
        whole = np.concatenate([x.view(np.uint8).reshape(len(x), -1) for x in rows], axis=1)
        return [base64.b64encode(x.tobytes()).decode() for x in whole]

    @classmethod
    def unpacked(cls, packed: list[str]) -> Tables:
        """The tables of ``packed`` fingerprints, which must all have one size."""
        raw = [base64.b64decode(x) for x in packed]
        size = len(raw[0]) if raw else 48  # bytes of three cells
        if any(len(x) != size for x in raw):
            raise ValueError("fingerprints of different sizes cannot be compared")
        table = cls(len(raw), size // 48)
        whole = np.frombuffer(b"".join(raw), np.uint8).reshape(len(raw), size)
        at = 0
        for name in ("count", "keys", "checks"):
            kind = getattr(table, name).dtype
            end = at + 3 * table.cells * kind.itemsize
            setattr(table, name, whole[:, at:end].copy().view(kind).ravel())
            at = end
        return table

    def subtract(self, other: Tables) -> None:
        if other.cells != self.cells:
            raise ValueError("fingerprints of different sizes cannot be compared")
        self.count -= other.count
        self.keys ^= other.keys
        self.checks ^= other.checks


def likeness(n: int, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Shared share of the distinct paragraphs of ``n`` pairs of texts, from peeled differences."""
    sizes = np.bincount(a[0], minlength=n) + np.bincount(b[0], minlength=n)
    differing = np.zeros(n, np.int64)
    waiting, cells = np.arange(n), CELLS
    while len(waiting):
        number = np.full(n, -1)
        number[waiting] = np.arange(len(waiting))
        table = Tables(len(waiting), cells)
        for (text, digest), sign in ((a, 1), (b, -1)):
            mine = number[text] >= 0
            table.add(number[text[mine]], digest[mine], sign)
        text, _, _, empty = table.peel()
        differing[waiting[empty]] = np.bincount(text, minlength=len(waiting))[empty]
        waiting, cells = waiting[~empty], cells * 2
    shared = (sizes - differing) / 2
    return np.where(sizes > 0, shared / np.maximum(sizes - shared, 1), 1.0)


def _digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    col = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], names=["text"])
    found, at = [], 0
    for rows, data, offsets in text_slices(iter([col])):
        text, digest = paragraph_digests(data, offsets)
        found.append((text + at, digest))
        at += len(rows)
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def fingerprints(texts: list[str], digests: tuple[np.ndarray, np.ndarray] | None = None, cells: int = CELLS) -> list[str]:
    """Fingerprint of each text; equal texts have equal ones."""
    text, digest = digests or _digests(texts)
    table = Tables(len(texts), cells)
    table.add(text, digest, 1)
    return table.packed()


def with_fingerprint(docs: DataFrame, cells: int = CELLS) -> DataFrame:
    """``(doc_id, fingerprint)`` of ``docs(doc_id, text)``, with ``cells`` cells in each part; a NULL text is empty."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            table = Tables(len(rows), cells)
            table.add(*paragraph_digests(data, offsets), 1)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(table.packed())], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(add, "doc_id long, fingerprint string")


def differing_paragraphs(pairs: DataFrame) -> DataFrame:
    """Which paragraphs differ between two versions, from their stored fingerprints alone.

    ``pairs(id, old, new)`` holds fingerprints of one size. Returns ``id, removed, added, complete``: the
    digests of the paragraphs that only the old and only the new version has, ascending. Where more differ
    than the fingerprints can tell, ``complete`` is false and both lists are NULL: compare
    fingerprints with more cells. A missing fingerprint gives NULLs as well.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old, new = (batch.column(c).to_pylist() for c in ("old", "new"))
            known = [i for i, both in enumerate(zip(old, new)) if None not in both]
            table = Tables.unpacked([old[i] for i in known])
            table.subtract(Tables.unpacked([new[i] for i in known]))
            text, digest, sign, empty = table.peel()
            removed, added, complete = ([None] * len(old) for _ in range(3))
            for row, i in enumerate(known):
                complete[i] = bool(empty[row])
                if complete[i]:
                    removed[i], added[i] = (np.sort(digest[(text == row) & (sign == s)].view(np.int64)).tolist() for s in (1, -1))
            lists = pa.list_(pa.int64())
            columns = [batch.column("id").cast(pa.int64()), pa.array(removed, lists), pa.array(added, lists), pa.array(complete, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "removed", "added", "complete"])

    return pairs.select("id", "old", "new").mapInArrow(compare, "id long, removed array<long>, added array<long>, complete boolean")


def with_next(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` in ranges of ``doc_id``, each followed by the first row after it.

    Returns ``range, follows, doc_id, text``, partitioned by range and sorted; the
    row with ``follows`` = 1 is the next range's first, and the first of all
    follows the last. Each text is shuffled once.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)
    bounds = [-float("inf"), *sorted(set(bounds) or {0.0}), float("inf")]
    cut = Bucketizer(splits=bounds, inputCol="place", outputCol="range")
    placed = cut.transform(docs.withColumn("place", F.col("doc_id").cast("double"))).drop("place")
    firsts = sorted((r.range, r.first) for r in placed.groupBy("range").agg(F.min("doc_id").alias("first")).collect())
    # One row per range, however many documents there are.
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    before = spark.createDataFrame(before, "first long, before double")
    rows = placed.join(F.broadcast(before), F.col("doc_id") == F.col("first"), "left")
    own = F.struct(F.col("range").alias("range"), F.lit(0).alias("follows"))
    extra = F.struct(F.col("before").alias("range"), F.lit(1).alias("follows"))
    rows = rows.select(
        F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, extra))).alias("at"), "doc_id", "text"
    )
    rows = rows.select("at.range", "at.follows", "doc_id", "text")
    return rows.repartition(parts, "range").sortWithinPartitions("range", "follows", "doc_id")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited version, and how alike they and the next text's are.

    The edited version has the last quarter of the code points replaced by the first as
    many of the next document by ``doc_id`` (after the last comes the first). Returns
    ``doc_id, n_chars, edited, fingerprint, edited_fingerprint, near_edited, near_next``.
    A NULL text is empty; two texts without paragraphs are alike. Rows without a
    ``doc_id`` are left out; repeated rows follow one another. Other columns are ignored.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last row, until the text after it is known
        for rows, _, _ in text_slices(batches):
            values = zip(*(rows.column(c).to_pylist() for c in ("follows", "doc_id", "text")))
            todo = []
            for follows, doc_id, text in chain(values):
                text = text or ""
                if waiting is not None:
                    todo.append((*waiting, text))
                waiting = None if follows else (doc_id, text)
            if not todo:
                continue
            ids, texts, after = map(list, zip(*todo))
            edited = [t[: len(t) - len(t) // 4] + o[: len(t) // 4] for t, o in zip(texts, after)]
            a, b, c = map(_digests, (texts, edited, after))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(map(len, texts), pa.int64()),
                    pa.array(edited, pa.string()),
                    pa.array(fingerprints(texts, a)),
                    pa.array(fingerprints(edited, b)),
                    pa.array(likeness(len(ids), a, b)),
                    pa.array(likeness(len(ids), a, c)),
                ],
                names=["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    return with_next(docs).mapInArrow(
        compare,
        "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions, with their likeness."""
    found = compare_with_edits(read_table(spark, tables, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )
