"""From a table of web documents to packed training sequences.

Every stage gets the documents its predecessor kept, as written to Parquet, and
returns them with the same columns; the last one returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm.language import accepted_documents, fit_languages
from hotcube.llm.mixing import UNWANTED, WEIGHTS, label_domains, mixing_rates, taken_by_rate
from hotcube.llm.near_duplicates import one_of_each
from hotcube.llm.packing import pack
from hotcube.llm.repeated_passages import without_repeated_passages
from hotcube.session import stored
from hotcube.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts without letters or unlike all of them go."""
    return accepted_documents(docs, fit_languages(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each(docs)


def first_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document already has."""
    return without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents taken at the rates that bring clean, noisy and toxic text to their target weights."""
    labels = label_domains(read_table(spark, sf_dir, "labels"))
    return taken_by_rate(docs, mixing_rates(docs, labels, WEIGHTS, unwanted=UNWANTED))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut into sequences of 2048."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", distinct_documents),
    ("repeated passages", first_passages),
    ("mixing to target weights", mixed_domains),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
