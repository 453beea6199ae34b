"""Packing tokenised documents into fixed-length training sequences.

All documents form one long run of token ids, cut every ``length`` ids; each
record says which part of which document lies where. The position of a
document in that run takes two passes: tokenising writes each document's
offset inside its partition, and the prefix sums of the partitions' totals
(one number per partition) turn these into global offsets.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm.textarrays import text_slices
from hotcube.session import stored
from hotcube.sources.tables import read_table

#: Token ids in a sequence.
SEQUENCE = 2048
#: Id that ends each document.
END_ID = 1
#: How a byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space and what follows it up to the next white space: no token crosses the start of such a piece.
_PIECE = re.compile(r"\s*\S+|\s+")
#: Characters that count as white space for the pattern above but not in every tokenizer.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Pieces whose ids a worker remembers, and the longest such piece.
_REMEMBERED = 600_000
_LONGEST = 64


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary in a ``tokenizers`` JSON file.

    An added token such as an end mark, written out in a text, gives its own id, and
    the text before and after it is encoded apart. A piece of text between white space
    always gives the same ids, so each worker merges a frequent piece once and then
    looks it up.
    """

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        added = {t["content"]: t["id"] for t in model["added_tokens"]}
        if any(t[k] for t in model["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        # The file writes printable bytes as themselves and the others as characters from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in added}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[list(ranks.values())] = [len(t) for t in ranks]
        self.dtype = np.dtype("<u2" if max(*ranks.values(), *added.values()) < 1 << 16 else "<u4")
        self._added = {t: np.array([i], self.dtype).tobytes() for t, i in added.items()}
        # Where several match, the longest counts.
        self._marks = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True))) or '(?!)'})")
        self._known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        """Merge many pieces in one call; the tokens' byte lengths tell where each piece ends."""
        ids = np.array(self._encoding.encode_ordinary("".join(pieces)), np.int64)
        ends = np.searchsorted(np.cumsum(self._sizes[ids]), np.cumsum([len(p.encode()) for p in pieces])) + 1
        packed, width = ids.astype(self.dtype).tobytes(), self.dtype.itemsize
        start = 0
        for piece, end in zip(pieces, (ends * width).tolist()):
            self._known[piece] = packed[start:end]
            start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed little-endian ids of each text."""
        # Every second part is an added token.
        parts = [self._marks.split(t) for t in texts]
        ids = iter(self._merged([p for s in parts for p in s[::2]]))
        return [b"".join(self._added[p] if i % 2 else next(ids) for i, p in enumerate(s)) for s in parts]

    def _merged(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without added tokens."""
        split = [None if _SEPARATORS.search(t) else _PIECE.findall(t) for t in texts]
        new = set().union(*(s for s in split if s)).difference(self._known)
        if len(self._known) + len(new) > _REMEMBERED:
            self._known = {}
            new = set().union(*(s for s in split if s))
        long = {p for p in new if len(p) > _LONGEST or not p[0].isspace() or p.isspace()}
        self._learn([p for p in new if p not in long])
        for piece in long:
            self._known[piece] = self._direct(piece)
        out = [self._direct(t) if s is None else b"".join(map(self._known.__getitem__, s)) for t, s in zip(texts, split)]
        for piece in long:
            del self._known[piece]
        return out

    def _direct(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), self.dtype).tobytes()


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> ByteTokenizer:
    return ByteTokenizer(vocabulary)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, part, start, n_tokens, ids)``: packed ids of every text, then ``end_id``.

    ``start`` counts the ids before the document in its partition ``part``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches):
        tokenizer = _tokenizer(vocabulary.value)
        end = np.array([end_id], tokenizer.dtype).tobytes()
        part, start = TaskContext.get().partitionId(), 0
        for rows, _, _ in text_slices(batches):
            ids = [x + end for x in tokenizer.encode([t or "" for t in rows.column("text").to_pylist()])]
            n = np.array([len(x) for x in ids], np.int64) // tokenizer.dtype.itemsize
            ends = start + np.cumsum(n)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.array(np.full(len(n), part)), pa.array(ends - n), pa.array(n), pa.array(ids, pa.binary())],
                names=["doc_id", "part", "start", "n_tokens", "ids"],
            )
            start = int(ends[-1])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, part long, start long, n_tokens long, ids binary"
    )


def pack(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Every document of ``docs(doc_id, text)`` cut into the pieces of fixed-length sequences.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``: the
    piece's place in its document and in its sequence, and its token ids as
    little-endian unsigned 32-bit values. Only the last sequence can be shorter
    than ``length``. A NULL or empty text is just ``end_id``; repeated rows are
    packed each; other columns are ignored; no documents give no rows.
    """
    tokens = stored(tokenize(docs, tokenizer_file, end_id))
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()
    before = np.zeros(max((r.part for r in totals), default=0) + 2, np.int64)
    before[[r.part + 1 for r in totals]] = [r.n for r in totals]
    before = docs.sparkSession.sparkContext.broadcast(np.cumsum(before))

    def cut(batches):
        for batch in batches:
            first = before.value[batch.column("part").to_numpy()] + batch.column("start").to_numpy()
            n = batch.column("n_tokens").to_numpy()
            pieces = (first + n - 1) // length - first // length + 1
            lo = 0
            for hi in [*(np.flatnonzero(np.diff(np.cumsum(n) // (1 << 20))) + 1), len(n)]:
                k = pieces[lo:hi]
                row = np.repeat(np.arange(lo, hi), k)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(k) - k, k)
                sequence = first[row] // length + nth
                begin = np.maximum(sequence * length, first[row]) - first[row]
                end = np.minimum((sequence + 1) * length - first[row], n[row])
                ids = {}
                for i in range(lo, hi):
                    packed = batch.column("ids")[i].as_py()
                    ids[i] = np.frombuffer(packed, f"<u{len(packed) // n[i]}").astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(row)),
                        *map(pa.array, (begin, end - begin, n[row], sequence, (first[row] + begin) % length)),
                        pa.array([ids[i][a:b].tobytes() for i, a, b in zip(row, begin, end)], pa.binary()),
                    ],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )
                lo = hi

    return tokens.mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


def packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of the whole document table in sequences of 2048 ids, each with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack(read_table(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
