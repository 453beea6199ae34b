"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector of hashed byte 2-grams and 3-grams, normalised to
length 1. Each language has a few centroids, found by clustering, so that
tables, headlines and prose of one language need not share a mean. The
closest centroid by cosine names the language; a text far from all of them
for its length is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm.textarrays import text_slices
from hotcube.sources.tables import read_table

#: Dimensions of the hashed 2-grams and of the 3-grams.
CELLS = 4096
#: Centroids per language.
CENTROIDS = 3
#: Labelled texts per language, on average, that the centroids are clustered from.
SAMPLE = 400
#: What a text with no letter, or without any learned language, is called.
UNKNOWN = "und"

#: Bytes and number of texts whose vectors are held at once: a vector takes up to 64 KB, however short its text.
_SLICE_BYTES = 1 << 18
_SLICE_ROWS = 512
_LETTERS = np.full(256, ord(" "), np.uint32)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """Learned languages, weights of the n-grams, and centroids with their language."""

    names: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    #: Least cosine accepted, by the binary logarithm of the text's bytes.
    floor: np.ndarray


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, their n-gram counts, their byte lengths)."""
    for whole, _, _ in text_slices(batches, size=_SLICE_BYTES, rows=_SLICE_ROWS):
        lower = pa.RecordBatch.from_arrays([pc.utf8_lower(whole.column("text"))], names=["text"])
        at = 0
        for part, data, offsets in text_slices(iter([lower]), size=_SLICE_BYTES):
            n = len(part)
            letters = _LETTERS[data]
            text = np.repeat(np.arange(n), np.diff(offsets)) * (2 * CELLS)
            left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
            pairs = letters[:-1] | letters[1:] << np.uint32(8)
            triples = pairs[:-1] | letters[2:] << np.uint32(16)
            spread = lambda x: ((x * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
            cells = np.concatenate(
                [
                    (text[: len(pairs)] + spread(pairs))[left[: len(pairs)] >= 2],
                    (text[: len(triples)] + CELLS + spread(triples))[left[: len(triples)] >= 3],
                ]
            )
            found = np.bincount(cells, minlength=n * 2 * CELLS).reshape(n, -1).astype(np.float32)
            yield whole.slice(at, n), found, np.diff(offsets)
            at += n


def _lettered(rows: pa.RecordBatch) -> np.ndarray:
    """Whether each text has a letter."""
    return np.array([t is not None and any(map(str.isalpha, t)) for t in rows.column("text").to_pylist()], bool)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _cluster(x: np.ndarray, k: int, passes: int = 12) -> np.ndarray:
    """Unit centroids of unit vectors: each next seed is the vector farthest from those before."""
    seeds = [x.mean(0)]
    for _ in range(min(k, len(x)) - 1):
        seeds.append(x[np.argmin(np.max(x @ np.array(seeds).T, axis=1))])
    c = np.array(seeds)
    for _ in range(passes):
        near = np.argmax(x @ c.T, axis=1)
        c = np.array([x[near == i].sum(0) if (near == i).any() else c[i] for i in range(len(c))])
        c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-12)
    # A few texts under a wrong label would otherwise get a centroid of their own.
    return c[np.bincount(near, minlength=len(c)) >= 0.05 * len(x)]


def _floors(nearest: list[tuple[int, float]], least: int = 50) -> np.ndarray:
    """Least cosine accepted for each length band, from the (bytes, cosine) of labelled texts.

    It is half of the least cosine in the band, so only what resembles no language goes. A
    band with fewer than ``least`` texts also looks at the next shorter ones, whose cosines
    are lower; lengths that still have too few reject nothing.
    """
    bands: list[list[float]] = [[] for _ in range(64)]
    for size, cosine in nearest:
        bands[int(size).bit_length()].append(cosine)
    floor = np.zeros(64, np.float32)
    for band in range(64):
        known: list[float] = []
        for near in reversed(bands[: band + 1]):
            known += near
            if len(known) >= least:
                floor[band] = 0.5 * min(known)
                break
    return floor


def fit_languages(labelled: DataFrame, centroids: int = CENTROIDS, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``labelled(doc_id, text, lang)``; rows without a text or language teach nothing.

    The n-gram weights come from all rows. The centroids are clustered from
    about ``sample`` rows per language, drawn by a hash of ``doc_id``; those
    without a letter are left out.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")

    def frequencies(batches):
        total = np.zeros(2 * CELLS, np.int64)
        for _, counts, _ in _counts(batches):
            total += (counts > 0).sum(0)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(2 * CELLS), "n": total})

    seen = np.zeros(2 * CELLS)
    for cell, n in rows.mapInArrow(frequencies, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        seen[cell] = n
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    names = sorted(sizes)
    idf = np.log((1 + sum(sizes.values())) / (1 + seen)).astype(np.float32) + 1

    def draw(batches):
        for part, counts, lengths in _counts(batches):
            x = _vectors(counts, idf).astype(np.float16)
            rows = pa.RecordBatch.from_arrays(
                [part.column("lang"), pa.array(lengths), pa.array([v.tobytes() for v in x], pa.binary())],
                names=["lang", "size", "x"],
            )
            yield rows.filter(pa.array(_lettered(part)))

    share = F.create_map(*(F.lit(v) for name in names for v in (name, min(1.0, sample / sizes[name])))) if names else None
    drawn = []
    if names:
        chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
        drawn = rows.where(chance < share[F.col("lang")]).mapInArrow(draw, "lang string, size long, x binary").collect()
    found, owner, nearest = [], [], []
    for i, name in enumerate(names):
        mine = [r for r in drawn if r.lang == name]
        if mine:
            x = np.stack([np.frombuffer(r.x, np.float16) for r in mine]).astype(np.float32)
            c = _cluster(x, centroids)
            found.append(c)
            owner += [i] * len(c)
            nearest += zip((r.size for r in mine), (x @ c.T).max(1))
    floor = _floors(nearest)
    stack = np.concatenate(found) if found else np.zeros((0, 2 * CELLS), np.float32)
    return LanguageModel(names, idf, stack.astype(np.float32), np.array(owner, np.int64), floor)


def _judged(model: LanguageModel, batches: Iterator[pa.RecordBatch]):
    """(rows, language, cosine, accepted) of runs of rows."""
    for part, counts, lengths in _counts(batches):
        lettered = _lettered(part)
        if len(model.centroids):
            cosine = _vectors(counts, model.idf) @ model.centroids.T
            best = np.argmax(cosine, axis=1)
            score = np.clip(cosine[np.arange(len(best)), best], 0, 1).astype(np.float64)
            names = np.array(model.names, object)[model.owner[best]]
        else:
            score, names = np.zeros(len(part)), np.full(len(part), UNKNOWN, object)
            lettered[:] = False
        bands = np.frexp(lengths.astype(np.float64))[1]
        score = np.where(lettered, score, 0.0)
        yield part, np.where(lettered, names, UNKNOWN), score, lettered & (score >= model.floor[bands])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, accepted)`` for every row of ``docs(doc_id, text)``.

    ``score`` is the cosine to the nearest centroid. A NULL text or one without
    a letter is ``und`` with score 0 and not accepted; so is every text when
    no language was learned. Repeated rows are judged each.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        for part, names, score, accepted in _judged(model.value, batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()), pa.array(score), pa.array(accepted)],
                names=["doc_id", "lang_pred", "score", "accepted"],
            )

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, lang_pred string, score double, accepted boolean")


def accepted_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is accepted as a learned language, with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for part, _, _, accepted in _judged(model.value, batches):
            yield part.filter(pa.array(accepted))

    return docs.mapInArrow(keep, docs.schema)


def is_held_out(parts: int, held: int):
    """Whether the checksum of ``doc_id`` puts a row into the part kept for tests."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == held


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    model = fit_languages(docs.where(~is_held_out(3, 1)))
    found = identify_languages(docs, model).withColumn("held_out", is_held_out(3, 1))
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")
