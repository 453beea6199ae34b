"""Every operator on one awkward table made up for the tests: NULLs, repeated rows, a long text, clashing names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hotcube.llm.fingerprints import compare_with_edits
from hotcube.llm.language import accepted_documents, fit_languages, identify_languages
from hotcube.llm.language_model import fit_language_model, score_texts
from hotcube.llm.mixing import mixing_rates, taken_by_rate
from hotcube.llm.near_duplicates import near_duplicates, one_of_each
from hotcube.llm.neighbours import nearest_neighbours
from hotcube.llm.packing import pack
from hotcube.llm.repeated_passages import repeated_passages, without_repeated_passages
from hotcube.llm.toxicity import fit_toxicity, toxicity

#: Names that operators use inside for columns of their own.
CLASHING = (
    "ids component_id score n_tokens rate p label words features part start range follows place "
    "a b doc token kept removed accepted domain id n head query"
).split()
LONG = "the quick brown fox jumps over lazy dogs near quiet rivers " * 4000


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (None, "a text without a key", "en"),
        (None, None, None),
        (1, None, "en"),
        (2, "", None),
        (3, "one two three four five six seven", "en"),
        (3, "one two three four five six seven", "en"),
        (4, "ONE two three four five six seven", None),
        (5, "der schnelle Fuchs", "de"),
        (6, LONG, "en"),
        (7, "\U0001f600 \u0000 \n\n é", "de"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return df.select("*", *(F.lit("x").alias(name) for name in CLASHING))


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


ALL = [1, 2, 3, 3, 4, 5, 6, 7, None, None]


def test_near_duplicates(docs):
    found = near_duplicates(docs)
    assert ids(found) == ALL
    assert {r.doc_id: r.component_id for r in found.collect()} == {None: None, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7}
    kept = one_of_each(docs)
    assert kept.columns == docs.columns and ids(kept) == [1, 2, 3, 5, 6, 7, None, None]


def test_repeated_passages(docs):
    assert ids(repeated_passages(docs)) == ALL
    kept = without_repeated_passages(docs)
    assert kept.columns == docs.columns and ids(kept) == ALL


def test_packing(docs):
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert ids(pieces.where("start = 0")) == ALL


def test_fingerprints(docs):
    assert ids(compare_with_edits(docs)) == [i for i in ALL if i is not None]


def test_languages(docs):
    model = fit_languages(docs)
    assert ids(identify_languages(docs, model)) == ALL
    kept = accepted_documents(docs, model)
    assert kept.columns == docs.columns and ids(kept) == [3, 3, 4, 5, 6, 7, None]


def test_language_model(docs):
    assert ids(score_texts(docs, *fit_language_model(docs))) == [1, 2, 3, 4, 5, 6, 7]


def test_toxicity(docs):
    labelled = docs.withColumn("toxic", F.when(F.col("doc_id") > 1, F.col("doc_id") % 2))
    assert ids(toxicity(docs, fit_toxicity(docs, labelled))) == ALL
    nothing = fit_toxicity(docs.limit(0), labelled)
    assert toxicity(docs.limit(0), nothing).count() == 0


def test_mixing(spark, docs):
    labels = spark.createDataFrame([(3, "u"), (3, "v"), (6, "v"), (None, "u"), (7, None), (99, "u")], "doc_id long, domain string")
    rates = mixing_rates(docs, labels, {"u": 0.5, "v": 0.5})
    assert ids(rates) == ALL
    kept = taken_by_rate(docs, rates.withColumn("rate", F.lit(1.0)))
    assert kept.columns == docs.columns and ids(kept) == ALL


def test_neighbours(spark):
    rows = [(None, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [4.0]), (4, []), (5, [1.0, None])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = vectors.select("*", *(F.lit("x").alias(name) for name in [*CLASHING, "parts", "block", "query_id"]))
    found = nearest_neighbours(vectors, F.col("vec_id") > 0)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 0.0), (2, 1, 1, 0.0)]
