"""Toxicity scores from a small recurrent network, run over every part of a text.

Words enter as the sum of a word vector and the mean vector of their characters' 3-grams. A
gated recurrent network reads each window of words in both directions, attention
pools its states, and the most toxic of the overlapping windows gives the text's
score. The network is trained in NumPy on a bounded sample of labelled texts; scoring is
spread over the cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm.language import is_held_out
from hotcube.llm.textarrays import PrefixHash, mix, text_slices, words
from hotcube.sources.tables import read_table

#: Words in a window, and between the starts of two windows.
WINDOW, STRIDE = 64, 48
#: Cells of the hashed word vectors and character vectors, their length, and the states per direction.
WORDS, CHARACTERS, WIDTH, STATES = 1 << 16, 1 << 12, 8, 8
#: Labelled texts of each kind that training uses, on average.
SAMPLE = 1000

# Letters and digits in lower case; other ASCII characters separate words.
_WORD_BYTES = np.full(256, 0x20, np.uint8)
_WORD_BYTES[128:] = np.arange(128, 256)
for _a, _b in ((b"0", b"9"), (b"a", b"z")):
    _WORD_BYTES[_a[0] : _b[0] + 1] = np.arange(_a[0], _b[0] + 1)
_WORD_BYTES[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


class Windows:
    """The overlapping windows of some texts, as positions in a table of their distinct words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = _WORD_BYTES[data]
        starts, ends, first = words(data, offsets)
        _, once, word = np.unique(PrefixHash(data).digests(starts, ends), return_index=True, return_inverse=True)
        starts, ends = starts[once], ends[once]
        hashes = PrefixHash(data).digests(starts, ends)
        self.words = (hashes % np.uint64(WORDS)).astype(np.int64)
        # 3-grams of each distinct word, its ends marked by the separators around it.
        padded = np.r_[np.uint8(0x20), data, np.uint8(0x20)].astype(np.int64)
        size = ends - starts
        at = np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())
        gram = padded[at] * 961 + padded[at + 1] * 31 + padded[at + 2]
        self.grams, self.gram_word = gram % CHARACTERS, np.repeat(np.arange(len(size)), size)
        self.gram_size = np.maximum(size, 1)[:, None]
        n = np.diff(first)
        count = np.maximum(-(-(n - (WINDOW - STRIDE)) // STRIDE), 1)
        self.text = np.repeat(np.arange(len(n)), count)
        begin = first[self.text] + (np.arange(len(self.text)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
        place = begin[:, None] + np.arange(WINDOW)
        self.inside = place < first[self.text + 1][:, None]
        word = np.r_[word, 0]
        self.steps = np.where(self.inside, word[np.minimum(place, len(word) - 1)], 0)
        if not len(self.words):
            self.words, self.gram_size = np.zeros(1, np.int64), np.ones((1, 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    y = np.exp(-np.clip(x, -60, 60))
    y += 1
    return np.reciprocal(y, out=y)


def _tanh(x: np.ndarray) -> np.ndarray:
    """By the exponential, which NumPy computes several times faster."""
    y = _sigmoid(2 * x)
    y *= 2
    y -= 1
    return y


class ToxicityNetwork:
    """Bidirectional gated recurrent network with attention pooling; parameters in ``w``."""

    def __init__(self, rng: np.random.Generator):
        normal = lambda *shape: rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)
        self.w = {
            "words": rng.normal(0, 0.1, (WORDS, WIDTH)).astype(np.float32),
            "characters": rng.normal(0, 0.1, (CHARACTERS, WIDTH)).astype(np.float32),
            "input": normal(2, WIDTH, 3 * STATES),
            "state": normal(2, STATES, 3 * STATES),
            "bias": np.zeros((2, 3 * STATES), np.float32),
            "attention": np.zeros(2 * STATES, np.float32),
            "output": normal(2 * STATES, 1)[:, 0],
            "level": np.full(1, -2, np.float32),
        }

    def _vectors(self, x: Windows) -> np.ndarray:
        grams = self.w["characters"][x.grams]
        mean = np.zeros((len(x.words), WIDTH), np.float32)
        if len(grams):
            mean = np.add.reduceat(grams, np.flatnonzero(np.diff(np.r_[-1, x.gram_word])), axis=0) / x.gram_size
        return self.w["words"][x.words] + mean.astype(np.float32)

    def forward(self, x: Windows, rows: np.ndarray, keep: bool = False):
        """Log-odds of the windows ``rows``; with ``keep`` also what the backward pass needs."""
        w, vectors = self.w, self._vectors(x)
        inside, steps = x.inside[rows], x.steps[rows]
        columns, whole = np.ascontiguousarray(steps.T), inside.all(0)
        states = np.zeros((WINDOW, len(rows), 2 * STATES), np.float32)
        trace = ([None] * WINDOW, [None] * WINDOW)
        for side in (0, 1):
            inputs = vectors @ w["input"][side] + w["bias"][side]
            h = np.zeros((len(rows), STATES), np.float32)
            for t in range(WINDOW) if side == 0 else reversed(range(WINDOW)):
                a, b = inputs[columns[t]], h @ w["state"][side]
                gates = _sigmoid(a[:, : 2 * STATES] + b[:, : 2 * STATES])
                r, z = gates[:, :STATES], gates[:, STATES:]
                new = _tanh(a[:, 2 * STATES :] + r * b[:, 2 * STATES :])
                after = new + z * (h - new)
                if not whole[t]:
                    after = np.where(inside[:, t, None], after, h)
                if keep:
                    trace[side][t] = (h, r, z, new, b[:, 2 * STATES :])
                h = states[t, :, side * STATES : (side + 1) * STATES] = after
        weight = np.where(inside.T, states @ w["attention"], -1e9)
        weight = np.exp(weight - weight.max(0)) * inside.T
        weight /= np.maximum(weight.sum(0), 1e-9)
        pooled = np.einsum("tn,tns->ns", weight, states)
        odds = pooled @ w["output"] + w["level"][0]
        return (odds, vectors, states, trace, weight, pooled) if keep else odds

    def gradient(self, x: Windows, rows: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Slope of the mean log-loss of the windows ``rows``, by parameter."""
        w = self.w
        odds, vectors, states, trace, weight, pooled = self.forward(x, rows, keep=True)
        inside, steps = x.inside[rows], x.steps[rows]
        up = (_sigmoid(odds) - label) / len(rows)
        g = {k: np.zeros_like(v) for k, v in w.items()}
        g["level"][0], g["output"][:] = up.sum(), up @ pooled
        to_pool = up[:, None] * w["output"]
        share = np.einsum("tns,ns->tn", states, to_pool)
        share = weight * (share - (weight * share).sum(0))
        g["attention"][:] = np.einsum("tn,tns->s", share, states)
        to_states = weight[:, :, None] * to_pool + share[:, :, None] * w["attention"]
        to_vectors = np.zeros_like(vectors)
        for side in (0, 1):
            back = np.zeros((len(rows), STATES), np.float32)
            for t in reversed(range(WINDOW)) if side == 0 else range(WINDOW):
                h, r, z, new, mixed = trace[side][t]
                back = back + to_states[t, :, side * STATES : (side + 1) * STATES]
                live = np.where(inside[:, t, None], back, 0)
                to_new = live * (1 - z) * (1 - new * new)
                to_gates = np.concatenate([to_new * mixed * r * (1 - r), live * (h - new) * z * (1 - z)], axis=1)
                to_input = np.concatenate([to_gates, to_new], axis=1)
                to_mixed = np.concatenate([to_gates, to_new * r], axis=1)
                g["state"][side] += h.T @ to_mixed
                g["bias"][side] += to_input.sum(0)
                g["input"][side] += vectors[steps[:, t]].T @ to_input
                np.add.at(to_vectors, steps[:, t], to_input @ w["input"][side].T)
                back = np.where(inside[:, t, None], live * z + to_mixed @ w["state"][side].T, back)
        np.add.at(g["words"], x.words, to_vectors)
        if len(x.grams):
            np.add.at(g["characters"], x.grams, (to_vectors / x.gram_size)[x.gram_word])
        return g

    def scores(self, x: Windows, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """(probability, window) of each text's most toxic window."""
        # Short windows together: the others need no masks.
        rows = np.argsort(~x.inside[:, -1], kind="stable")
        odds = np.empty(len(rows), np.float32)
        for i in range(0, len(rows), 2048):
            odds[rows[i : i + 2048]] = self.forward(x, rows[i : i + 2048])
        order = np.lexsort((-odds, x.text))
        best = order[np.searchsorted(x.text, np.arange(texts))]
        return _sigmoid(odds[best].astype(np.float64)), best


def _arrays(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


def _word_evidence(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """How much more often each word cell occurs in toxic texts: a first guess for its vector."""
    seen = np.zeros((2, WORDS))
    for text, label in zip(texts, labels):
        seen[int(label), np.unique(Windows(*_arrays([text])).words)] += 1
    n = np.bincount(labels.astype(int), minlength=2) + 1.0
    ratio = np.log((seen[1] + 0.5) / n[1]) - np.log((seen[0] + 0.5) / n[0])
    error = np.sqrt(1 / (seen[1] + 0.5) + 1 / (seen[0] + 0.5))
    return np.where(np.abs(ratio) > 3 * error, ratio, 0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, passes: int = 6) -> ToxicityNetwork:
    """Train on ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` marks as 1 or 0.

    About ``sample`` labels of each kind are drawn by a hash of ``doc_id``, and only these few
    rows meet the documents. A document is toxic if any of its labels says so. Each step
    learns from the most toxic window of each text, as scoring reads it.
    """
    rng = np.random.default_rng(0)
    network = ToxicityNetwork(rng)
    labels = labels.where("toxic in (0, 1) and doc_id is not null")
    labels = labels.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if not sizes:
        return network
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    share = F.create_map(*(F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, sample / n))))
    drawn = F.broadcast(labels.where(chance < share[F.col("toxic")]))
    drawn = docs.select("doc_id", "text").join(drawn, "doc_id").toPandas().sort_values("doc_id")
    if drawn.empty:
        return network
    texts, labels = [t or "" for t in drawn.text], drawn.toxic.to_numpy(np.float32)
    network.w["words"][:, 0] += _word_evidence(texts, labels)
    first, second = ({k: np.zeros_like(v) for k, v in network.w.items()} for _ in range(2))
    step = 0
    order = rng.permutation(len(texts))
    groups = [order[i : i + 64] for i in range(0, len(order), 64)]
    groups = [(rows, Windows(*_arrays([texts[j] for j in rows]))) for rows in groups]
    for _ in range(passes):
        for i in rng.permutation(len(groups)):
            rows, x = groups[i]
            _, best = network.scores(x, len(rows))
            step += 1
            for k, g in network.gradient(x, best, labels[rows]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                network.w[k] -= 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
    return network


def toxicity(docs: DataFrame, network: ToxicityNetwork) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text)``: the probability that it is toxic.

    All overlapping windows of a text are read. A NULL or empty text has one empty window.
    Repeated rows are scored each, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches):
        for rows, data, offsets in text_slices(batches):
            found, _ = shared.value.scores(Windows(data, offsets), len(rows))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(found)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = (read_table(spark, tables, name) for name in ("documents", "labels"))
    scored = toxicity(docs, fit_toxicity(docs, labels.where(~is_held_out(5, 0))))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", is_held_out(5, 0).alias("held_out"), "score", predicted.alias("predicted"))
