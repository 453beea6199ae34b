"""Preference pairs, neighbour search and mixing on small tables made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hotcube.llm.mixing import UNWANTED, WEIGHTS, mixing_rates, taken_by_rate
from hotcube.llm.neighbours import nearest_neighbours
from hotcube.llm.preferences import format_preferences


def test_the_common_turns_become_the_prompt(spark):
    # Made-up chat turns; the second pair is equal on both sides, the third has one side only.
    rows = [
        (1, True, 0, "user", "hi"), (1, True, 1, "assistant", "good"), (1, True, 1, "assistant", "good"),
        (1, False, 0, "user", "hi"), (1, False, 1, "assistant", None),
        (2, True, 0, None, "same"), (2, False, 0, "user", "same"),
        (3, True, 0, "assistant", "alone"), (None, True, 0, "user", "x"),
    ]
    turns = spark.createDataFrame(rows, "pair_id long, chosen boolean, turn long, role string, text string")
    found = {r.pair_id: r for r in format_preferences(turns).collect()}
    assert set(found) == {1, 2, 3}
    assert found[1].prompt == "<|user|>\nhi<|end|>\n" and found[1].prompt_turns == 1
    (start, end), = found[1].chosen_mask
    assert found[1].chosen[start:end] == "good<|end|>\n"
    assert (found[2].chosen, found[2].rejected, found[2].chosen_mask) == ("", "", [])
    assert found[3].prompt == "" and found[3].rejected == ""
    assert format_preferences(turns.limit(0)).count() == 0


def test_searching_all_parts_in_small_blocks_misses_nothing(spark):
    x = np.random.default_rng(5).normal(size=(900, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(df, F.col("vec_id") % 30 == 0, k=5, sure=1.0, block=11).toPandas().sort_values(["query_id", "rank"])
    assert len(found) == 30 * 5
    for i, mine in found.groupby("query_id"):
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        d[i] = np.inf
        assert list(mine.vec_id) == list(np.argsort(d, kind="stable")[:5])


def test_neighbours_against_all_distances(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1200, 16)) + 3 * rng.normal(size=(12, 16))[rng.integers(0, 12, 1200)]
    x[50:60] = x[49]
    bad = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + bad, "vec_id long, embedding array<double>")
    found = nearest_neighbours(df, F.col("vec_id") % 40 == 0).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for i, mine in found.groupby("query_id"):
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        d[i] = np.inf
        hits += len(set(np.argsort(d, kind="stable")[:10]) & set(mine.vec_id))
        assert list(mine["rank"]) == list(range(1, 11))
        assert mine.score.to_numpy() == pytest.approx(d[mine.vec_id])
    assert found.query_id.nunique() == 30 and hits >= 0.9 * 300
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_rates_bring_domains_to_their_weights(spark):
    rows = [(i, ("sun sea sand " if i % 2 else "tax law fee ") * 10) for i in range(200)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, "a" if i % 2 else "b") for i in range(0, 100)], "doc_id long, domain string")
    rates = mixing_rates(docs, labels, {"a": 0.8, "b": 0.2})
    tokens = rates.groupBy((F.col("doc_id") % 2).alias("odd")).agg(F.sum(F.col("n_tokens") * F.col("rate")).alias("n"))
    n = {r.odd: r.n for r in tokens.collect()}
    assert n[1] / (n[0] + n[1]) == pytest.approx(0.8, abs=0.02)
    assert rates.count() == 202 and rates.where("rate < 0").isEmpty()
    taken = {r.doc_id for r in taken_by_rate(docs, rates).collect()}
    assert sum(i % 2 for i in taken if i < 200) >= 95
    assert mixing_rates(docs.limit(0), labels, {"a": 1.0}).count() == 0
    assert mixing_rates(docs, labels.limit(0), {"a": 0.5, "b": 0.5}).count() == 202


@pytest.mark.parametrize("noisy, toxic", [(10, 0), (0, 0), (10, 50), (0, 50)])
def test_scarce_noise_costs_no_clean_text(spark, noisy, toxic):
    # Made-up noise and insults, in 1000 documents of equal length.
    kinds = ["noisy"] * noisy + ["toxic"] * toxic + ["clean"] * (1000 - noisy - toxic)
    text = {"noisy": "zxq qqj vvk ", "toxic": "vilex grubbo snark ", "clean": "sun sea sand "}
    docs = spark.createDataFrame([(i, text[k] * 10) for i, k in enumerate(kinds)], "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(kinds)), "doc_id long, domain string")
    rates = mixing_rates(docs, labels, WEIGHTS, unwanted=UNWANTED)
    taken = {r.doc_id for r in taken_by_rate(docs, rates).collect()}
    n = {k: sum(kinds[i] == k for i in taken) for k in text}
    assert n["clean"] >= 0.99 * kinds.count("clean")
    assert n["toxic"] <= 0.05 * toxic
