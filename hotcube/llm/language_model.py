"""Scoring texts with a maximum-entropy language model over word classes.

A word's probability has factors given the words before it: that of its class, and that
of the word's place in its class. The classes come from clustering frequent
words by what follows them; a hash deals rarer words over classes of their own, and the
end of a text has one. Classes and places are found in two steps of 12 choices each, so a word
is compared with 48 others and not with its whole class. Each step is a softmax over hashed features: the previous
word, the one before it (a skip), and both together. A class of rarer words has places
that several share; their counts tell them apart. Tasks update the weights by
gradient steps over their own documents, and after each round the cluster averages them.

Word counts cover the whole training corpus. Only a fixed number of frequent words is
ever broadcast; the counts of all others reach the texts through a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm.frequent import most_frequent
from hotcube.llm.language import is_held_out
from hotcube.llm.textarrays import PrefixHash, ascii_lower, mix, text_slices, words
from hotcube.session import stored
from hotcube.sources.tables import read_table

#: Frequent words that get classes, their clusters, and the most frequent ones that describe what follows.
HEAD, CLUSTERS, FOLLOWERS = 8192, 30, 256
#: Places in a class; a larger cluster of words forms several classes.
PLACES = 128
#: Classes that the rarer words are dealt over.
RARE_CLASSES = 16
#: Frequent words whose counts travel with the model instead of through the join.
KNOWN = 1 << 17
#: Cells of the hashed previous word, skipped word, and pair of words.
CELLS = (4096, 4096, 16384)
#: Choices of each step towards a word, and the steps.
CHOICES, STEPS = 12, 4
#: Rows of weights that pairs of a feature cell and the steps so far are hashed to.
PAIRS = 1 << 16
#: Tokens of a gradient step.
BATCH = 1 << 16
#: Rounds of training; each covers its share of the documents.
ROUNDS = 2
_RARE = CLUSTERS + HEAD // PLACES
_END = _RARE + RARE_CLASSES
_NEVER = -1e9
_END_HASH = np.uint64(0x1234567)
_ONES = np.ones(CHOICES, np.float32)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, is the text's first) of every word, and of the end of each text."""
    data = ascii_lower(data)
    starts, ends, first = words(data, offsets)
    n = np.diff(first) + 1
    at = np.cumsum(n)
    hashes = np.full(at[-1], _END_HASH)
    is_word = np.ones(at[-1], bool)
    is_word[at - 1] = False
    hashes[is_word] = PrefixHash(data).digests(starts, ends)
    opens = np.zeros(at[-1], bool)
    opens[at - n] = True
    return np.repeat(np.arange(len(n)), n), hashes, opens


def _context(hashes: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Cells of the three features for each token; before a text stands its end."""
    one = np.r_[_END_HASH, hashes[:-1]]
    one[opens] = _END_HASH
    two = np.r_[_END_HASH, one[:-1]]
    two[opens] = _END_HASH
    base = np.cumsum([0, *CELLS])
    both = mix(one * np.uint64(3) + two)
    return np.stack([(x % np.uint64(c)).astype(np.int64) + b for x, c, b in zip((one, mix(two), both), CELLS, base)])


def _rounded(x: np.ndarray) -> np.ndarray:
    """Floats with 10 bits after the leading one, which compress to half the size."""
    bits = x.astype(np.float32).view(np.uint32)
    return ((bits + np.uint32(1 << 12)) & np.uint32(0xFFFFE000)).view(np.float32)


@dataclass
class Softmax:
    """A softmax whose scores are sums of the weights of three feature cells and a bias."""

    weights: np.ndarray
    #: One row for each group of outcomes.
    bias: np.ndarray

    def __getstate__(self) -> tuple:
        """Compressed, as every executor keeps a copy on disk."""
        return self.weights.shape, zlib.compress(_rounded(self.weights).tobytes(), 1), self.bias

    def __setstate__(self, state: tuple) -> None:
        shape, packed, self.bias = state
        self.weights = np.frombuffer(zlib.decompress(packed), np.float32).reshape(shape)

    def _exponents(self, cells: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Logarithms of the choices' weights; as biases are logarithms of shares, only wild sums need the limit."""
        x = np.take(self.bias, group, axis=0)
        for row in cells:
            x += np.take(self.weights, row, axis=0)
        return np.minimum(x, 60, out=x)

    def log(self, cells: np.ndarray, wanted: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Natural log-probability of the wanted choice for each column of feature cells."""
        x = self._exponents(cells, group)
        chosen = x.ravel()[np.arange(len(wanted)) * CHOICES + wanted]
        return chosen - np.log(np.exp(x, out=x) @ _ONES)

    def learn(self, cells: np.ndarray, wanted: np.ndarray, seen: np.ndarray, group: np.ndarray, rate: float = 0.3) -> None:
        """One gradient step, scaled per cell by the squares of its past gradients (``seen``)."""
        slope = self._exponents(cells, group)
        np.exp(slope, out=slope)
        slope *= (1 / (slope @ _ONES))[:, None]
        slope.ravel()[np.arange(len(wanted)) * CHOICES + wanted] -= 1
        rows = cells.ravel()
        total = np.stack([np.bincount(rows, np.tile(column, len(cells)), PAIRS) for column in np.ascontiguousarray(slope.T)])
        total = total.astype(np.float32)
        seen += np.einsum("ij,ij->j", total, total)
        total *= rate / np.sqrt(seen + 1)
        self.weights -= total.T


def _steps(cells: np.ndarray, classes: np.ndarray, places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows of weights, choice, group of choices) of each step towards the words."""
    so_far = np.zeros(len(classes), np.int64)
    for step, digit in enumerate((classes // CHOICES, classes % CHOICES, places // CHOICES, places % CHOICES)):
        rows = cells if not step else (mix((cells * CHOICES**3 + so_far).astype(np.uint64)) % np.uint64(PAIRS)).astype(np.int64)
        yield rows, digit, so_far
        so_far = so_far * CHOICES + digit


@dataclass
class LanguageModel:
    """Counts of the training corpus, classes of frequent words, and feature weights."""

    tokens: int
    distinct: int
    #: Hashes of the most frequent words, sorted, with their counts.
    known: np.ndarray
    counts: np.ndarray
    #: Class and place in it of the known words; the first rare class stands for a word that is dealt by its hash.
    classes: np.ndarray
    places: np.ndarray
    #: Tokens and distinct words at each place of the rare classes.
    rare_tokens: np.ndarray = field(default_factory=lambda: np.zeros(RARE_CLASSES * PLACES, np.int64))
    rare_words: np.ndarray = field(default_factory=lambda: np.zeros(RARE_CLASSES * PLACES, np.int64))
    #: One for each step towards a word.
    steps: list[Softmax] = field(default_factory=list)

    def place(self, hashes: np.ndarray) -> np.ndarray:
        """Position among the known words, -1 for others."""
        if not len(self.known):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at, -1)

    def class_of(self, hashes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(class, place in the class) of each word."""
        dealt = _dealt(hashes)
        classes, places = _RARE + dealt // PLACES, dealt % PLACES
        if len(self.known):
            frequent = (place >= 0) & (self.classes[place] < _RARE)
            classes = np.where(frequent, self.classes[place], classes)
            places = np.where(frequent, self.places[place], places)
        end = hashes == _END_HASH
        return np.where(end, _END, classes), np.where(end, 0, places)


def _dealt(hashes: np.ndarray) -> np.ndarray:
    """Place of rarer words, counted through all rare classes."""
    return (hashes >> np.uint64(40)).astype(np.int64) % (RARE_CLASSES * PLACES)


def _count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts, words as hashes."""

    def count(batches):
        waiting, size = [], 0

        def flush():
            found, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])

        for _, data, offsets in text_slices(batches):
            waiting.append(_tokens(data, offsets)[1])
            size += len(waiting[-1])
            if size > 6_000_000:
                yield flush()
                waiting, size = [], 0
        if waiting:
            yield flush()

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _summed(parts: DataFrame) -> dict[int, np.ndarray]:
    """Sum of ``(block, n, cells)`` rows holding float arrays, block by block, with memory for one of each."""

    def add(batches):
        total: dict[int, list] = {}
        for batch in batches:
            for block, n, cells in zip(*(batch.column(i).to_pylist() for i in range(3))):
                cells = np.frombuffer(zlib.decompress(cells), np.float32)
                have = total.setdefault(block, [0, np.zeros(len(cells), np.float64)])
                have[0] += n
                have[1] += cells
        for block, (n, cells) in total.items():
            yield _block(block, n, cells)

    rows = parts.repartition("block").mapInArrow(add, _BLOCKS).collect()
    return {r.block: (r.n, np.frombuffer(zlib.decompress(r.cells), np.float32)) for r in rows}


_BLOCKS = "block long, n long, cells binary"


def _block(block: int, n: int, cells: np.ndarray) -> pa.RecordBatch:
    packed = zlib.compress(cells.astype(np.float32).tobytes(), 1)
    return pa.RecordBatch.from_pydict({"block": [int(block)], "n": [int(n)], "cells": [packed]})


def _word_classes(docs: DataFrame, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the known words and places in them: frequent ones clustered by the frequent words around them."""
    head = np.argsort(-model.counts, kind="stable")[:HEAD]
    rank = np.full(len(model.known) + 1, -1)
    rank[head] = np.arange(len(head))
    shared = docs.sparkSession.sparkContext.broadcast((model, rank))

    def follow(batches):
        model, rank = shared.value
        pairs = np.zeros(HEAD * 2 * FOLLOWERS, np.int64)
        for _, data, offsets in text_slices(batches):
            _, hashes, opens = _tokens(data, offsets)
            at = rank[model.place(hashes)]
            a, b = at[:-1], at[1:]
            inside = (a >= 0) & (b >= 0) & ~opens[1:]
            a, b = a[inside], b[inside]
            after, before = b < FOLLOWERS, a < FOLLOWERS
            cells = np.r_[a[after] * 2 * FOLLOWERS + b[after], b[before] * 2 * FOLLOWERS + FOLLOWERS + a[before]]
            pairs += np.bincount(cells, minlength=len(pairs))
        for i, part in enumerate(np.split(pairs, 32)):
            yield _block(i, 1, part)

    found = _summed(docs.select("text").mapInArrow(follow, _BLOCKS))
    classes, places = np.full(len(model.known), _RARE), np.zeros(len(model.known), np.int64)
    if not found or not len(head):
        return classes, places
    x = np.sqrt(np.concatenate([found[i][1] for i in range(32)]).reshape(HEAD, -1)[: len(head)])
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    rng = np.random.default_rng(0)
    centres = x[rng.permutation(len(x))[:CLUSTERS]]
    for _ in range(20):
        near = np.argmax(x @ centres.T, axis=1)
        centres = np.stack([x[near == i].sum(0) if (near == i).any() else centres[i] for i in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    made = 0
    for i in range(len(centres)):
        # From the most frequent word on.
        mine = head[near == i]
        nth = np.arange(len(mine))
        classes[mine], places[mine] = made + nth // PLACES, nth % PLACES
        made += -(-len(mine) // PLACES)
    return classes, places


def _biases(model: LanguageModel, ends: int) -> list[np.ndarray]:
    """Logarithms of the share of tokens behind each choice, by step and group; what no word has is never predicted."""
    n = np.zeros((CHOICES**2, CHOICES**2))
    frequent = model.classes < _RARE
    n[model.classes[frequent], model.places[frequent]] = model.counts[frequent]
    n[_RARE:_END, :PLACES] = (model.rare_tokens + model.rare_words + 1).reshape(RARE_CLASSES, PLACES)
    n[_END, 0] = ends + 1
    tokens = [n.reshape(CHOICES**k, CHOICES, -1).sum(2) for k in range(STEPS)]
    share = [x / np.maximum(x.sum(1, keepdims=True), 1) for x in tokens]
    return [np.where(x > 0, np.log(np.maximum(x, 1e-30)), _NEVER).astype(np.float32) for x in share]


def fit_language_model(docs: DataFrame, known: int = KNOWN) -> tuple[LanguageModel, DataFrame]:
    """A model of ``docs(doc_id, text)``, and its full table of word counts ``(word, n)``.

    The counts of the ``known`` most frequent words travel with the model.
    """
    vocabulary = stored(_count_words(docs))
    total = vocabulary.agg(F.sum("n"), F.count("*")).first()
    end = np.uint64(_END_HASH).astype(np.int64)
    top = most_frequent(vocabulary.where(F.col("word") != int(end)), "word", known).toPandas()
    known = top.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    none = np.zeros(len(top), np.int64)
    model = LanguageModel(total[0] or 0, total[1], known[order], top.n.to_numpy(np.int64)[order], none + _RARE, none)
    model.classes, model.places = _word_classes(docs, model)
    ends = vocabulary.where(F.col("word") == int(end)).select("n").first()
    dealt = F.shiftrightunsigned("word", 40) % (RARE_CLASSES * PLACES)
    shared_places = vocabulary.where(F.col("word") != int(end)).groupBy(dealt).agg(F.sum("n"), F.count("*"))
    for at, tokens, distinct in shared_places.collect():
        model.rare_tokens[at], model.rare_words[at] = tokens, distinct
    frequent = model.classes < _RARE
    np.subtract.at(model.rare_tokens, _dealt(model.known[frequent]), model.counts[frequent])
    np.subtract.at(model.rare_words, _dealt(model.known[frequent]), 1)
    # The biases start at the shares, so the features only learn what differs from them.
    model.steps = [Softmax(np.zeros((PAIRS, CHOICES), np.float32), bias) for bias in _biases(model, ends.n if ends else 0)]

    for turn in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def train(batches):
            model = shared.value
            mine = [Softmax(x.weights.copy(), x.bias) for x in model.steps]
            seen, n = [np.zeros(PAIRS, np.float32) for _ in mine], 0
            for _, data, offsets in text_slices(batches):
                _, hashes, opens = _tokens(data, offsets)
                cells, (classes, places) = _context(hashes, opens), model.class_of(hashes, model.place(hashes))
                for i in range(0, len(hashes), BATCH):
                    part = slice(i, i + BATCH)
                    for k, (rows, wanted, group) in enumerate(_steps(cells[:, part], classes[part], places[part])):
                        mine[k].learn(rows, wanted, seen[k], group)
                n += len(hashes)
            if n:
                # A cell counts as much as it learned, so tasks that never met it do not dilute it.
                for k, (step, squares) in enumerate(zip(mine, seen)):
                    weight = np.sqrt(squares)
                    for i, (part, w) in enumerate(zip(np.split(step.weights, 8), np.split(weight, 8))):
                        yield _block(16 * k + i, n, _rounded((part * w[:, None]).ravel()))
                    yield _block(16 * k + 8, n, weight)

        mine = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn)
        found = _summed(mine.select("text").mapInArrow(train, _BLOCKS))
        shared.destroy()
        if found:
            for k, x in enumerate(model.steps):
                total = np.concatenate([found[16 * k + i][1] for i in range(8)]).reshape(x.weights.shape)
                weight = found[16 * k + 8][1][:, None]
                x.weights = np.where(weight > 0, total / np.maximum(weight, 1e-9), x.weights).astype(np.float32)
    return model, vocabulary


def score_texts(docs: DataFrame, model: LanguageModel, vocabulary: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs(doc_id, text)``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of
    single-word counts with one added. Tokens are words separated by ASCII white space, A-Z
    as lower case, and one end; ``n_known`` of them occur in the training texts. A NULL text
    is empty. Rows repeating a ``doc_id`` must repeat its text; they give one row. Rows
    without a ``doc_id`` are left out, other columns ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    end = int(np.uint64(_END_HASH).astype(np.int64))
    ends = vocabulary.where(F.col("word") == end).select("n").first()
    ends = ends.n if ends else 0
    floor = float(np.log10(model.tokens + model.distinct + 1))
    rare_floor = np.log10(model.rare_tokens + model.rare_words + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums per text, and a row per rarer word whose count is still to come."""
        model = shared.value
        row = TaskContext.get().partitionId() << 40
        for rows, data, offsets in text_slices(batches):
            text, hashes, opens = _tokens(data, offsets)
            place = model.place(hashes)
            classes, places = model.class_of(hashes, place)
            cells, chosen = _context(hashes, opens), np.zeros(len(hashes))
            for i in range(0, len(hashes), 1 << 14):
                part = slice(i, i + (1 << 14))
                for step, choice in zip(model.steps, _steps(cells[:, part], classes[part], places[part])):
                    chosen[part] += step.log(*choice)
            known = place >= 0
            count = np.where(known, model.counts[place] if len(model.counts) else 0, 0)
            count[classes == _END] = ends
            single = np.log10(count + 1.0)
            log = chosen / np.log(10)
            # Words that share a place are told apart by their counts.
            log += np.where((classes >= _RARE) & (classes < _END), single - rare_floor[_dealt(hashes)], 0)
            n = len(rows)
            ids, numbers = rows.column("doc_id").to_numpy(), np.arange(row, row + n)
            row += n
            sums = [np.bincount(text, w, minlength=n) for w in (None, count > 0, single, log)]
            yield _scores(numbers, ids, np.zeros(n, np.int64), *sums)
            far = np.flatnonzero(~known & (classes != _END))
            order = far[np.lexsort((hashes[far], text[far]))]
            if len(order):
                new = np.flatnonzero(np.r_[True, (text[order][1:] != text[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])])
                times = np.diff(np.r_[new, len(order)])
                zero = np.zeros(len(new))
                yield _scores(numbers[text[order[new]]], ids[text[order[new]]], hashes[order[new]].view(np.int64), times, zero, zero, zero)

    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = stored(docs.mapInArrow(score, "row long, doc_id long, word long, n long, known long, single double, log double"))
    # 0 marks the sums of a text; no word has that hash.
    whole = parts.where("word = 0").dropDuplicates(["doc_id"])
    # Words that are no longer frequent enough to be among the known ones.
    most = int(model.counts.min()) if len(model.counts) else model.tokens
    tail = vocabulary.where(F.col("n") <= most).select("word", F.col("n").alias("c"))
    far = (
        parts.where("word <> 0")
        .select("row", "word", "n")
        .join(tail, "word")
        .groupBy("row")
        .agg(F.sum("n").alias("more"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("weight"))
    )
    more, weight = F.coalesce("more", F.lit(0)), F.coalesce("weight", F.lit(0.0))
    return whole.join(far, "row", "left").select(
        "doc_id",
        F.col("n").alias("n_tokens"),
        (F.col("known") + more).alias("n_known"),
        F.lit(int(model.tokens)).cast("long").alias("train_tokens"),
        (F.col("single") + weight - F.col("n") * floor).alias("base_score"),
        (F.col("log") + weight).alias("score"),
    )


def _scores(*columns: np.ndarray) -> pa.RecordBatch:
    types = (pa.int64(),) * 5 + (pa.float64(),) * 2
    names = ["row", "doc_id", "word", "n", "known", "single", "log"]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, types)], names=names)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    docs = read_table(spark, tables, "documents")
    model, vocabulary = fit_language_model(docs.where(~is_held_out(7, 2)))
    scored = score_texts(docs, model, vocabulary)
    return scored.select("doc_id", is_held_out(7, 2).alias("held_out"), *scored.columns[1:])
