"""Removing passages that already occur earlier in the corpus, byte-exact.

A byte goes if it lies in a ``length``-byte string that also starts earlier
(in a document with a smaller id, or earlier in the same one). Sorting every
suffix of a corpus would move many times its size, so suffixes are compared
where it matters:

1. Every ``length``-byte window picks an anchor, the half-length string with
   the least hash in it. Equal windows pick equal anchors. Neighbouring windows
   with one anchor form a segment; a segment equal to an earlier one goes whole.
2. Segments whose anchor occurs in different surroundings are the edges of
   repeated passages. There every window start is a suffix of its own. Each task
   sorts its suffixes by merging sorted runs; two suffixes are compared by a
   binary search for their common extension over polynomial prefix hashes, and
   suffixes found equal are verified byte by byte.
3. Each task passes on one representative per distinct window, and the
   shuffle merges the tasks' runs to find the earliest of all.

No step holds all occurrences of a common passage together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm.textarrays import PrefixHash, mix, text_slices
from hotcube.session import release_shuffles, stored
from hotcube.sources.tables import read_table

#: Bytes of the strings that may occur only once.
LENGTH = 100
_SECOND_BASE = 0xC2B2AE3D27D4EB4F
_PLACE = (1 << 24) - 1


def _segments(data: np.ndarray, offsets: np.ndarray, length: int):
    """(anchor hash, content hash, first window, windows) of every run of windows with one anchor."""
    half = length // 2
    width = length - half + 1
    n = len(data) - length + 1
    parts = []
    hashes = PrefixHash(data)
    # Blocks keep a position within the bits left for it next to the hash.
    for base in range(0, max(n, 0), _PLACE - length):
        stop = min(base + _PLACE - length, n)
        at = np.arange(base, stop + length - half)
        anchor = mix(hashes.of(at, at + half))
        value = (anchor & ~np.uint64(_PLACE)) | (at - base).astype(np.uint64)
        padded = np.full(len(value) + (-len(value)) % width + width, ~np.uint64(0))
        padded[: len(value)] = value
        blocks = padded.reshape(-1, width)
        left = np.minimum.accumulate(blocks, axis=1).ravel()
        right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        m = stop - base
        least = (np.minimum(right[:m], left[width - 1 : width - 1 + m]) & np.uint64(_PLACE)).astype(np.int64)
        text = np.searchsorted(offsets, np.arange(base, stop), "right") - 1
        inside = offsets[text + 1] - np.arange(base, stop) >= length
        change = np.ones(m + 1, bool)
        change[1:-1] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(change[:-1] & inside)
        last = np.flatnonzero(change[1:] & inside)
        parts.append(
            (anchor[least[first]], hashes.digests(first + base, last + base + length), text[first], first + base, last - first + 1)
        )
    return [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (a, h, doc_id, lo): those that repeat an earlier row's (a, h), and edges.

    A row with a negative ``n`` is known to be a repeat. An edge is the first row of each ``h`` where one ``a`` has several. Only the
    first rows of the current ``a`` and of the current ``h`` are kept between batches.
    """
    held, given = np.zeros((5, 0), np.int64), True
    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in ("a", "h", "doc_id", "lo", "n")])
        k = held.shape[1]
        rows = np.concatenate([held, rows], axis=1)
        new_a = np.r_[True, rows[0, 1:] != rows[0, :-1]]
        new_h = new_a | np.r_[True, rows[1, 1:] != rows[1, :-1]]
        group = np.cumsum(new_a) - 1
        several = np.bincount(group, new_h)[group] > 1
        origin = np.flatnonzero(new_h)[np.cumsum(new_h) - 1]
        edge = new_h & several & (rows[4] > 0)
        again = ~new_h & (rows[2:4] != rows[2:4, origin]).any(0) | (rows[4] < 0)
        edge[:k], again[:k] = edge[:k] & ~given, False
        edge[1:k] = False
        keep = edge | again
        kept = rows[2:, keep]
        kept[2] = np.abs(kept[2])
        yield pa.RecordBatch.from_arrays([*map(pa.array, kept), pa.array(edge[keep])], names=["doc_id", "lo", "n", "edge"])
        opened = np.flatnonzero(new_a)[-1]
        held = rows[:, [opened] if opened == origin[-1] else [opened, origin[-1]]]
        given = bool(several[-1])


_MARKS = "doc_id long, lo long, n long, edge boolean"


def sort_suffixes(
    data: np.ndarray, hashes: PrefixHash, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """(order, equal to the one before) of the suffixes at ``starts``, compared over ``length`` bytes.

    Suffixes are grouped by their first 8 bytes; within the groups, sorted runs
    are merged in pairs, all groups at once. Equal suffixes stay in order of position.
    """
    head = min(8, length)
    key = np.zeros(len(starts), np.uint64)
    for i in range(head):
        key = key << np.uint64(8) | data[starts + i].astype(np.uint64)
    order = np.argsort(key, kind="stable")
    key = key[order]
    suffix = starts[order]
    opens = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    size = np.diff(np.r_[opens, len(key)])
    begin, end = np.repeat(opens, size), np.repeat(opens + size, size)

    def common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffix pairs, found by binary search."""
        low = np.where(hashes.of(x, x + length) == hashes.of(y, y + length), length, head)
        high = np.full(len(x), length)
        while (open_ := np.flatnonzero(high - low > 1)).size:
            middle = (low[open_] + high[open_]) // 2
            same = hashes.of(x[open_], x[open_] + middle) == hashes.of(y[open_], y[open_] + middle)
            low[open_[same]], high[open_[~same]] = middle[same], middle[~same]
        return low

    width = 1
    while (active := np.flatnonzero(end - begin > width)).size:
        at = active - begin[active]
        run = at // width
        low = np.minimum(begin[active] + (run ^ 1) * width, end[active])
        partner = low.copy()
        high = np.minimum(low + width, end[active])
        x = suffix[active]
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            mine, other = x[open_], suffix[middle]
            shared = common(mine, other)
            differ = shared < length
            step = np.minimum(shared, length - 1)
            before = np.where(differ, data[other + step] < data[mine + step], run[open_] % 2 == 1)
            low[open_[before]], high[open_[~before]] = middle[before] + 1, middle[~before]
        target = begin[active] + (run & ~1) * width + at % width + (low - partner)
        moved, places = suffix[active], order[active]
        suffix[target], order[target] = moved, places
        width *= 2
    same = np.zeros(len(suffix), bool)
    if len(suffix) > 1:
        same[1:] = common(suffix[:-1], suffix[1:]) == length
    return order, same


def _distinct_windows(data: np.ndarray, starts: np.ndarray, length: int):
    """(class of each window, two hashes of each window); equal classes are verified byte by byte."""
    base = None
    while True:
        hashes = PrefixHash(data) if base is None else PrefixHash(data, base)
        order, same = sort_suffixes(data, hashes, starts, length)
        pairs = np.flatnonzero(same)
        true = True
        for i in range(0, len(pairs), 1 << 15):
            x, y = starts[order[pairs[i : i + (1 << 15)]]], starts[order[pairs[i : i + (1 << 15)] - 1]]
            true &= all((data[x + j] == data[y + j]).all() for j in range(length))
        if true:
            break
        base = ((base or _SECOND_BASE) * 5 + 2) | 1  # different texts met in one hash: sort again under another
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(~same) - 1
    ends = starts + length
    return group, mix(PrefixHash(data).of(starts, ends)), mix(PrefixHash(data, _SECOND_BASE).of(starts, ends))


def _expand(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def _lists(col: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, lo, n) of an array column of ranges."""
    flat = pc.list_flatten(col)
    return pc.list_parent_indices(col).to_numpy(), flat.field("lo").to_numpy(), flat.field("n").to_numpy()


def _with_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """``docs`` with the ranges of each document as one array (NULL if it has none)."""
    lists = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("lo", "n")).alias("_ranges"))
    return docs.join(lists.withColumnRenamed("doc_id", "_doc_id"), F.col("doc_id") == F.col("_doc_id"), "left").drop("_doc_id")


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, lo, n)``: windows ``lo .. lo + n - 1`` of a document that also start earlier.

    Positions count the bytes of the UTF-8 text; a window is ``length`` bytes long.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def segments(batches):
        for rows, data, offsets in text_slices(batches):
            anchor, content, text, lo, n = _segments(data, offsets, length)
            ids = rows.column("doc_id").to_numpy()[text]
            lo -= offsets[text]
            # Repeats within the run are settled here, and leave for a partition of their own:
            # a line that fills whole texts must not meet all its copies in one task.
            order = np.lexsort((lo, ids, content, anchor))
            anchor, content, ids, lo, n = (v[order] for v in (anchor, content, ids, lo, n))
            new = np.r_[True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])][: len(lo)]
            if len(lo):
                origin = np.flatnonzero(new)[np.cumsum(new) - 1]
                elsewhere = (ids != ids[origin]) | (lo != lo[origin])
                anchor = np.where(elsewhere, mix(mix(ids.astype(np.uint64)) + lo.astype(np.uint64)), anchor)
                n = np.where(elsewhere, -n, n)
                keep = new | elsewhere
                anchor, content, ids, lo, n = (v[keep] for v in (anchor, content, ids, lo, n))
            values = (anchor.astype(np.int64), content.astype(np.int64), ids, lo, n)
            yield pa.RecordBatch.from_arrays([*map(pa.array, values)], names=["a", "h", "doc_id", "lo", "n"])

    def merged(rows: DataFrame) -> DataFrame:
        return rows.repartition("a").sortWithinPartitions("a", "h", "doc_id", "lo").mapInArrow(_repeats, _MARKS)

    marks = stored(merged(docs.mapInArrow(segments, "a long, h long, doc_id long, lo long, n long")))
    # Each step shuffles about twice the size of the texts; the next one needs only what was stored.
    release_shuffles(docs.sparkSession)

    def edges(batches):
        for rows, data, offsets in text_slices(batches):
            text, lo, n = _lists(rows.column("_ranges"))
            if not len(lo):
                continue
            start = _expand(lo + offsets[text], n)
            text = np.repeat(text, n)
            start, once = np.unique(start, return_index=True)
            text = text[once]
            ids, lo = rows.column("doc_id").to_numpy()[text], start - offsets[text]
            group, h1, h2 = _distinct_windows(data, start, length)
            order = np.lexsort((lo, ids, group))
            first = np.r_[True, group[order][1:] != group[order][:-1]]
            origin = order[np.flatnonzero(first)[np.cumsum(first) - 1]]
            # As above, repeats found here leave under a key of their own; the others are still to be merged.
            again = ~first & ((ids[order] != ids[origin]) | (lo[order] != lo[origin]))
            keep = order[first | again]
            settled = again[first | again]
            ids, lo = ids[keep], lo[keep]
            key = np.where(settled, mix(mix(ids.astype(np.uint64)) + lo.astype(np.uint64)), h1[keep])
            values = (key.astype(np.int64), h2[keep].astype(np.int64), ids, lo, np.where(settled, -1, 1))
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, values)],
                names=["a", "h", "doc_id", "lo", "n"],
            )

    windows = _with_ranges(docs, marks.where("edge")).mapInArrow(
        edges, "a long, h long, doc_id long, lo long, n long"
    )
    found = stored(marks.unionByName(merged(windows)).where("not edge").select("doc_id", "lo", "n"))
    del windows
    release_shuffles(docs.sparkSession)
    return found


def _removed(text: bytes, lo: np.ndarray, n: np.ndarray, length: int) -> np.ndarray:
    """Flat (start, end, start, end ...) of the bytes to remove, overlaps joined."""
    change = np.bincount(lo, minlength=len(text) + 1) - np.bincount(lo + n + length - 1, minlength=len(text) + 1)
    return np.flatnonzero(np.diff(np.r_[0, np.cumsum(change) > 0, 0]))


def _cut(docs: DataFrame, length: int, schema, result: Callable) -> DataFrame:
    """Maps ``result(rows, texts, spans)`` over documents with their removed spans."""

    def cut(batches):
        for rows, data, offsets in text_slices(batches):
            row, lo, n = _lists(rows.column("_ranges"))
            bounds = np.searchsorted(row, np.arange(len(rows) + 1)) if len(row) else np.zeros(len(rows) + 1, int)
            texts, spans = [], []
            for i in range(len(rows)):
                mine = slice(bounds[i], bounds[i + 1])
                texts.append(data[offsets[i] : offsets[i + 1]].tobytes())
                spans.append(_removed(texts[-1], lo[mine], n[mine], length) if bounds[i] < bounds[i + 1] else np.zeros(0, int))
            yield result(rows, texts, spans)

    return _with_ranges(docs, repeated_ranges(docs, length)).mapInArrow(cut, schema)


def _kept(text: bytes, spans: np.ndarray) -> bytes:
    edges = [0, *spans.tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` for every row of ``docs(doc_id, text)``.

    ``removed`` lists the byte spans (start, end) that occur earlier in the
    corpus, ``kept`` holds the other bytes. A NULL text is empty; a text under
    ``length`` bytes keeps all. Rows repeating a ``doc_id`` must repeat its
    text; they count as one document and each give a row. A row without a ``doc_id`` has
    no place in the order: it keeps all and makes no other text a repeat. Other columns are ignored.
    """

    def result(rows, texts, spans):
        flat = pa.array(np.concatenate(spans).astype(np.int64))
        pairs = pa.StructArray.from_arrays([flat[::2], flat[1::2]], names=["start", "end"])
        ends = np.cumsum([0, *(len(s) // 2 for s in spans)]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id").cast(pa.int64()),
                pa.array([len(t) for t in texts], pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pairs),
                pa.array([_kept(t, s) for t, s in zip(texts, spans)], pa.binary()),
            ],
            names=["doc_id", "n_bytes", "removed", "kept"],
        )

    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return _cut(docs.select("doc_id", "text"), length, schema, result)


def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with all columns, its texts without the passages that occur earlier.

    A character cut in two by a removed span goes whole. Texts without repeats stay as they are,
    and so do rows without a ``doc_id``.
    """

    def result(rows, texts, spans):
        at = rows.schema.names.index("text")
        whole = rows.column("text").to_pylist()
        text = [w if not len(s) else _kept(t, s).decode("utf-8", "ignore") for w, t, s in zip(whole, texts, spans)]
        rows = rows.set_column(at, rows.schema.field(at), pa.array(text, rows.schema.field(at).type))
        return rows.select([n for n in rows.schema.names if n != "_ranges"])

    return _cut(docs, length, docs.schema, result)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes seen earlier are gone."""
    found = repeated_passages(read_table(spark, tables, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
