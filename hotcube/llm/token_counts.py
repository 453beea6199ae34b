"""Token counts of whole texts without tokenising each text.

A tokenizer first splits a text into pre-tokens (words, digits, runs of signs) and
then breaks each pre-token into pieces, always the same ones. So the pieces are counted
once per distinct pre-token of the corpus, and a text's count is the sum over its
pre-tokens. The most frequent pre-tokens reach the texts as a small table of bounded
size; all others meet them in a join, where none of them can be frequent.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hotcube.llm.frequent import most_frequent
from hotcube.llm.textarrays import text_slices
from hotcube.session import stored
from hotcube.sources.tables import read_table

#: Pre-tokens whose counts every task holds: 2**17 keys of at most 65 characters.
FREQUENT = 1 << 17
#: A longer pre-token is named by its digest.
LONGEST = 64
#: Distinct pre-tokens that a task sums up before it hands them on.
HELD = 1 << 18
#: Anything but common white space and letters, digits and signs up to Latin Extended-B. Within these, lower case and
#: character classes are the same in every version of Unicode.
_OTHER = re.compile("[^\t\n\r -~\xa1-\u024f]")
#: Characters that Python takes for white space and the pattern may not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _add(found: Counter, pretokens: list[str], n: int) -> None:
    for pretoken in pretokens:
        found[pretoken] += n


class PreTokens:
    """The pre-tokens of texts, as the tokenizer in a ``tokenizers`` JSON file splits them."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores.
        tokenizer, parts = Tokenizer.from_str(definition), json.loads(definition)
        self._normalizer, self._splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        added = parts["added_tokens"]
        if any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        kinds = [n["type"] for n in (parts["normalizer"] or {}).get("normalizers", [])]
        splits = [p for p in (parts["pre_tokenizer"] or {}).get("pretokenizers", []) if p["type"] == "Split"]
        if kinds != ["NFC", "Replace", "Lowercase"] or len(splits) != 1 or not splits[0]["invert"]:
            raise ValueError("expected a tokenizer of lower-cased text that is split by one pattern")
        self._pattern = regex.compile(splits[0]["pattern"]["Regex"])
        marks = sorted((t["content"] for t in added), key=len, reverse=True)
        self._marks = re.compile("|".join(map(re.escape, marks)) or "(?!)")
        # The same vocabulary for text that is already normalised and split.
        last = parts["pre_tokenizer"]["pretokenizers"][-1]
        self._pieces = Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "pre_tokenizer": last, "added_tokens": []}))

    def count(self, text: str) -> tuple[Counter, int]:
        """How often each pre-token occurs, and how many added tokens are written in the text.

        White space always separates pre-tokens, so each distinct word is split once, and one of
        letters alone is a pre-token as it stands.
        """
        parts, found = self._marks.split(text), Counter()
        for part in parts:
            if not _OTHER.search(part):
                words = Counter(part.lower().split())
            else:
                written, words = Counter([part] if _SEPARATORS.search(part) else part.split()), Counter()
                for word, n in written.items():
                    if _OTHER.search(word):
                        _add(found, self._split(word), n)
                    else:
                        words[word.lower()] += n
            mixed = {w: words[w] for w in words if not w.isalpha()}
            for word in mixed:
                del words[word]
            found.update(words)
            for word, n in mixed.items():
                _add(found, self._pattern.findall(word), n)
        return found, len(parts) - 1

    def _split(self, text: str) -> list[str]:
        """The library's own way, which is exact for every script but slow."""
        text = self._normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]

    def pieces(self, pretokens: list[str]) -> list[int]:
        return [len(e) for e in self._pieces.encode_batch_fast(pretokens, add_special_tokens=False)]


@lru_cache(maxsize=2)
def _pretokens(definition: str) -> PreTokens:
    return PreTokens(definition)


def _key(pretoken: str) -> str:
    """A short name: no pre-token contains the blank that digests begin with."""
    return pretoken if len(pretoken) <= LONGEST else " " + hashlib.sha256(pretoken.encode()).hexdigest()


def pretoken_pieces(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(key, n, pieces)`` for each distinct pre-token of ``docs(text)``: how often it occurs, and its tokens."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def rows(found: Counter) -> pa.RecordBatch:
        columns = [pa.array(list(found), pa.string()), pa.array(found.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["pretoken", "n"])

    def collect(batches):
        pretokens, found = _pretokens(definition.value), Counter()
        for texts, _, _ in text_slices(batches):
            # Texts that a line break separates count like one.
            found.update(pretokens.count("\n".join(t or "" for t in texts.column("text").to_pylist()))[0])
            if len(found) > HELD:
                yield rows(found)
                found = Counter()
        yield rows(found)

    def break_up(batches):
        pretokens = _pretokens(definition.value)
        for batch in batches:
            distinct = batch.column("pretoken").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_key, distinct)), batch.column("n"), pa.array(pretokens.pieces(distinct), pa.int64())],
                names=["key", "n", "pieces"],
            )

    distinct = docs.select("text").mapInArrow(collect, "pretoken string, n long")
    distinct = distinct.groupBy("pretoken").agg(F.sum("n").alias("n"))
    return distinct.mapInArrow(break_up, "key string, n long, pieces long")


def count_tokens(docs: DataFrame, tokenizer_file: str, frequent: int = FREQUENT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs(doc_id, text)``.

    The count is that of the tokenizer in ``tokenizer_file`` for the whole text, without
    tokens around it; an added token written in the text counts as one. A NULL or empty
    text has none. Repeated rows and rows without a ``doc_id`` are counted each; other
    columns are ignored; no rows give none. ``frequent`` is the number of pre-tokens
    that tasks hold in memory, which changes the work but not the counts.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    pieces = stored(pretoken_pieces(docs, tokenizer_file))
    top = most_frequent(pieces, "key", frequent).select("key", "pieces").toPandas()
    known = spark.sparkContext.broadcast(dict(zip(top["key"].tolist(), top["pieces"].tolist())))

    def add_up(batches):
        pretokens, have = _pretokens(definition.value), known.value
        row = TaskContext.get().partitionId() << 40
        for texts, _, offsets in text_slices(batches):
            counts, rare = [], []
            for text in texts.column("text").to_pylist():
                found, total = pretokens.count(text or "")
                others = []
                for pretoken, n in found.items():
                    one = have.get(pretoken)
                    if one is None:
                        key = _key(pretoken)
                        one = have.get(key) if key is not pretoken else None
                        if one is None:
                            others.append({"key": key, "n": n})
                            continue
                    total += n * one
                counts.append(total)
                rare.append(others)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range(row, row + len(counts)), pa.int64()),
                    texts.column("doc_id").cast(pa.int64()),
                    pa.array(offsets[1:] - offsets[:-1], pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array(rare, pa.list_(pa.struct([("key", pa.string()), ("n", pa.int64())]))),
                ],
                names=["row", "doc_id", "n_bytes", "n_tokens", "rare"],
            )
            row += len(counts)

    schema = "row long, doc_id long, n_bytes long, n_tokens long, rare array<struct<key: string, n: long>>"
    counted = stored(docs.select("doc_id", "text").mapInArrow(add_up, schema))
    rare = counted.select("row", F.inline("rare")).withColumnRenamed("n", "times")
    more = rare.join(pieces, "key").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("more"))
    total = F.col("n_tokens") + F.coalesce("more", F.lit(0))
    return counted.join(more, "row", "left").select("doc_id", "n_bytes", total.alias("n_tokens"))


def document_token_counts(spark: SparkSession, tables: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit``."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(read_table(spark, tables, "documents"), file)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
