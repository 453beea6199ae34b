"""Mixing documents to target weights of domains that only a labelled part is known to belong to.

A classifier learned from the labelled documents gives every document a
probability for each domain, so a document counts towards several domains at once. Rates per document are then fitted so that the expected tokens
of each domain reach their target: least squares by projected gradient steps,
each a keyed sum over the cluster, with rates kept from going below zero.

Everything here is DataFrame operations; the driver sees only numbers per domain
and the classifier's weights.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.session import stored
from hotcube.sources.tables import read_table

#: Cells of the hashed vocabulary.
CELLS = 1 << 15
#: Labelled documents that the classifier learns from, on average.
SAMPLE = 4000
#: Weight of the penalty that leaves only telling words in the classifier.
PENALTY = 0.002
#: Target weights of the domains told apart by the labels table.
WEIGHTS = {"clean": 0.97, "noisy": 0.03, "toxic": 0.0}
#: Domains that may stay below their weight: a corpus without them is as good.
UNWANTED = ("noisy", "toxic")


def _words(docs: DataFrame) -> DataFrame:
    """``docs`` with its words and runs of signs, as written, as a hashed vector."""
    words = F.split(F.coalesce("text", F.lit("")), "\\s*\\b\\s*")
    return HashingTF(binary=True, numFeatures=CELLS, inputCol="words", outputCol="features").transform(
        docs.withColumn("words", words)
    )


def _with_probabilities(docs: DataFrame, labels: DataFrame, domains: list[str], sample: int) -> DataFrame:
    """``docs(doc_id, text, n_tokens)`` as ``(doc_id, n_tokens, p)``: the probability of each domain.

    A logistic regression learns from about ``sample`` documents named in
    ``labels(doc_id, domain)``, drawn by a hash of ``doc_id``.
    """
    labels = labels.where(F.col("domain").isin(domains)).groupBy("doc_id").agg(F.min("domain").alias("domain"))
    share = min(1.0, sample / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < share)
    index = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    known = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", index.cast("double").alias("label"))
    known = stored(known)
    n = known.groupBy("label").count().count()
    if n < 2:
        # Nothing tells the domains apart: all are equally likely, or the only one seen is certain.
        only = known.select("label").first()
        p = [1 / len(domains)] * len(domains) if only is None else [float(i == only.label) for i in range(len(domains))]
        return docs.select("doc_id", "n_tokens", F.array(*map(F.lit, p)).alias("p"))
    learner = LogisticRegression(family="multinomial", regParam=PENALTY, elasticNetParam=1.0, maxIter=30)
    found = learner.fit(_words(known)).transform(_words(docs)).withColumn("p", vector_to_array("probability"))
    # A domain after the last one seen has no probability of its own.
    padded = F.concat("p", F.array_repeat(F.lit(0.0), F.lit(len(domains)) - F.size("p")))
    return found.select("doc_id", "n_tokens", padded.alias("p"))


def mixing_rates(
    docs: DataFrame,
    labels: DataFrame,
    weights: dict[str, float],
    total: float | None = None,
    sample: int = SAMPLE,
    unwanted: Collection[str] = (),
) -> DataFrame:
    """``(doc_id, n_tokens, domains, rate)`` for every row of ``docs(doc_id, text)``.

    ``labels`` names the ``domain`` of some ``doc_id``; ``weights`` gives each domain's
    share of the mixed corpus. ``domains`` maps each domain to the document's
    probability, and ``rate`` is how often to take the document, so that the
    expected tokens of every domain are its share of ``total`` tokens. Without
    ``total``, the corpus is as large as it can be without any domain growing.
    The weights of ``unwanted`` domains are upper limits: such a domain never grows
    to reach its share, and its scarcity does not make the corpus smaller.

    Tokens are words. A NULL or empty text has none and does not affect the fit;
    repeated rows count each. Labels without a document, of an unknown domain or
    repeated for a document (one is taken) do no harm; without any label all
    documents are equally likely of each domain. Targets that rates of 0 or more
    cannot reach are met as closely as they can be.
    """
    domains = sorted(weights)
    share = np.array([weights[d] for d in domains]) / sum(weights.values())
    wanted = np.array([d not in unwanted for d in domains], bool)
    tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit("\\S+")).cast("long")
    counted = docs.select("doc_id", "text", tokens.alias("n_tokens"))
    scored = stored(_with_probabilities(counted, labels, domains, sample))

    p = [F.col("p")[i] for i in range(len(domains))]
    tokens = F.col("n_tokens")

    def sums(rate: Column) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each domain, and how they answer to a common change of the rates above 0."""
        live = F.when(rate > 0, tokens).otherwise(0)
        pairs = [F.sum(live * a * b) for a in p for b in p]
        row = scored.agg(*(F.sum(tokens * rate * a) for a in p), *pairs).first()
        values = np.array([x or 0.0 for x in row])
        return values[: len(p)], values[len(p) :].reshape(len(p), len(p))

    rate = F.lit(1.0)
    now, curve = sums(rate)
    if total is None:
        total = min((have / s for have, s, w in zip(now, share, wanted) if w and s > 0), default=0.0)
    target = np.where(wanted, share * total, np.minimum(share * total, now))
    error = np.abs(now - target).sum()
    while error > 1e-4 * max(total, 1.0):
        step = np.linalg.lstsq(curve + 1e-9 * np.trace(curve) * np.eye(len(p)), now - target, rcond=None)[0]
        # Projection on rates of 0 or more after each step.
        moved = F.greatest(F.lit(0.0), rate - sum((F.lit(float(s)) * x for s, x in zip(step, p)), F.lit(0.0)))
        now, curve = sums(moved)
        better = np.abs(now - target).sum()
        if better > 0.99 * error:
            break
        rate, error = moved, better
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), "p")
    return scored.select("doc_id", "n_tokens", named.alias("domains"), rate.alias("rate"))


def label_domains(labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)``: toxic, noisy (low quality) or clean."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "noisy").otherwise("clean")
    return labels.where("toxic is not null and quality is not null").select("doc_id", domain.alias("domain"))


def document_mixing_rates(spark: SparkSession, tables: str) -> DataFrame:
    """How often to take each document for a corpus of clean text with little noise and nothing toxic."""
    labels = label_domains(read_table(spark, tables, "labels"))
    return mixing_rates(read_table(spark, tables, "documents"), labels, WEIGHTS, unwanted=UNWANTED)


def taken_by_rate(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``rates(doc_id, rate)`` takes, each at most once.

    A rate of 1 or more always takes a row; below that, the row's chance is drawn by a
    hash of ``doc_id``, so every run takes the same rows. Rows without a rate go; those
    without a ``doc_id`` are drawn together.
    """
    chance = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_003)) / 1_000_003
    taken = rates.where(chance < F.col("rate")).select(F.col("doc_id").alias("_taken")).distinct()
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_taken")), "left_semi")
