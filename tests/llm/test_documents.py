"""Operators on documents against plain calculations over small texts made up for the tests."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hotcube.llm.fingerprints import Tables, compare_with_edits, differing_paragraphs, fingerprints, paragraph_digests, with_fingerprint
from hotcube.llm.language import accepted_documents, fit_languages, identify_languages
from hotcube.llm.language_model import fit_language_model, score_texts
from hotcube.llm.near_duplicates import near_duplicates, one_of_each
from hotcube.llm.packing import pack
from hotcube.llm.repeated_passages import repeated_passages, without_repeated_passages
from hotcube.llm.textarrays import PrefixHash, mix, text_slices
from hotcube.llm.toxicity import fit_toxicity, toxicity

# The second text column and the count clash with names that operators use inside.
SCHEMA = "doc_id long, text string, n long, ids string, component_id string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, i, "x", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    base = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(40)]
    near = [" ".join(w if rng.random() > 0.02 else word() for w in base[i % 4].split()) for i in range(40)]
    shared = " ".join(word() for _ in range(40))
    joined = [f"{word()} {shared} {word()}\n{shared}" for _ in range(10)]
    odd = [None, "", " \n\t ", "a", "A b", "ab" * 4000, "a b c d e " * 900, base[0], base[0].upper()]
    return [*base, *near, *joined, *odd]


def similar(texts):
    """(shingles, smallest document reachable over links) of each text, from all pairs."""
    sets = []
    for t in texts:
        w = "".join(c.lower() if c.isascii() else c for c in t or "").encode().split()
        sets.append(set(zip(*(w[i:] for i in range(5)))) if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_duplicates_match_all_pairs(spark, texts):
    want, docs = similar(texts), frame(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == want
    assert {r.doc_id for r in one_of_each(docs).collect()} == {g for _, g in want.values()}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_documents_of_the_same_paragraphs_are_linked_only_when_similar(spark):
    rng = random.Random(8)
    paragraphs = [" ".join(f"w{rng.randrange(500)}" for _ in range(40)) for _ in range(16)]
    texts = ["\n".join(paragraphs[i] for i in sorted(rng.sample(range(16), 10))) for _ in range(80)]
    want = similar(texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, texts)).collect()}
    assert found == want and 1 < len({g for _, g in want.values()}) < 80


def test_long_words_built_to_collide_get_different_hashes(spark):
    # The Thue-Morse word and its mirror have equal polynomial hashes modulo a power of two.
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    mirror = word.translate(str.maketrans("ab", "ba"))
    data = np.frombuffer((word + mirror + word).encode(), np.uint8)
    starts = np.array([0, 1024, 2048])
    assert len(set(PrefixHash(data).of(starts, starts + 1024).tolist())) == 1
    first, other, again = PrefixHash(data).digests(starts, starts + 1024)
    assert first == again != other
    assert [r.component_id for r in near_duplicates(frame(spark, [word, mirror, word])).orderBy("doc_id").collect()] == [0, 1, 0]


def test_slices_hold_few_rows_however_short():
    batch = pa.RecordBatch.from_pydict({"text": ["ab", None, "c"] * 7})
    slices = [(len(rows), bytes(data)) for rows, data, _ in text_slices(iter([batch]), rows=6)]
    assert slices == [(6, b"abcabc")] * 3 + [(3, b"abc")]


def test_repeated_passages_match_a_scan_of_every_window(spark, texts):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        b = (t or "").encode()
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - 99):
            if b[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(b[p : p + 100])
        want[i] = np.frombuffer(b, np.uint8)[~gone].tobytes()
    docs = frame(spark, texts)
    rows = repeated_passages(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == want
    assert all(r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.removed) for r in rows)
    # A row sent twice is the same document, not an earlier copy of itself.
    twice = repeated_passages(docs.limit(1).unionByName(docs.limit(1))).collect()
    assert [len(r.removed) for r in twice] == [0, 0]
    assert without_repeated_passages(docs).columns == docs.columns
    assert repeated_passages(docs.limit(0)).count() == 0


def test_packed_pieces_give_back_every_token(spark, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    mark = "<|endoftext|>"
    special = [*texts, f"a {mark} b", f"{mark}{mark} it's {mark}\n", f"<|endoftext| {mark}", "x\x1cy  z \n\n 12 it's"]
    pieces = pack(frame(spark, special), file, length=64).toPandas().sort_values(["doc_id", "start"])
    ids = pieces.groupby("doc_id").ids.agg(lambda x: np.frombuffer(b"".join(map(bytes, x)), "<u4").tolist())
    assert ids.to_dict() == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(special)}
    sequences = pieces.groupby("sequence_id").length.sum()
    assert (sequences.iloc[:-1] == 64).all() and sequences.iloc[-1] <= 64
    assert pack(frame(spark, []), file).count() == 0


def test_fingerprints_find_the_differing_paragraphs(spark, texts):
    rows = {r.doc_id: r for r in compare_with_edits(frame(spark, texts)).collect()}
    for i, t in enumerate(texts):
        t, after = t or "", texts[(i + 1) % len(texts)] or ""
        assert rows[i].edited == t[: len(t) - len(t) // 4] + after[: len(t) // 4]
        assert (rows[i].near_edited == 1) == (rows[i].edited == t) or len(set(t.split())) < 9
    assert fingerprints(["a b", "a b", "a c"])[0] == fingerprints(["a b"])[0] != fingerprints(["a c"])[0]
    assert compare_with_edits(frame(spark, [])).count() == 0


def test_stored_fingerprints_tell_which_paragraphs_differ(spark, texts):
    def pieces(text):
        data = np.frombuffer((text or "").encode(), np.uint8)
        return set(paragraph_digests(data, np.array([0, len(data)]))[1].view(np.int64).tolist())

    edited = [*texts[1:], texts[0]]
    for cells in (8, 512):
        old, new = (with_fingerprint(frame(spark, t), cells).toDF("id", c) for t, c in ((texts, "old"), (edited, "new")))
        rows = differing_paragraphs(old.join(new, "id")).collect()
        complete = [r for r in rows if r.complete]
        for r in complete:
            a, b = pieces(texts[r.id]), pieces(edited[r.id])
            assert (r.removed, r.added) == (sorted(a - b), sorted(b - a))
        assert len(rows) == len(texts) and (len(complete) == len(rows)) == (cells == 512)
        assert all(r.removed is r.added is None for r in rows if not r.complete)
    (missing,) = differing_paragraphs(spark.createDataFrame([(1, None, "x")], "id long, old string, new string")).collect()
    assert missing.complete is None


def test_a_cell_that_only_looks_like_a_single_digest_is_left(spark):
    table = Tables(2, 8)
    table.add(np.array([0, 1]), np.array([5, 6], np.uint64), 1)
    # A made-up digest in a cell of the second table where it does not belong.
    wrong = next(i for i in range(24, 32) if not table.count[i] and mix(np.array([8], np.uint64))[0] % 8 != i - 24)
    table.count[wrong], table.keys[wrong], table.checks[wrong] = 1, 7, Tables._check(np.array([7], np.uint64))[0]
    text, digest, _, empty = table.peel()
    assert (text.tolist(), digest.tolist(), empty.tolist()) == ([0, 1], [5, 6], [True, False])


def test_languages_are_told_apart_and_noise_is_rejected(spark):
    rng = random.Random(5)
    words = {"xx": ["kota", "lumi", "saari", "vesi", "talo"], "yy": ["brzeg", "szczyt", "krzew", "drzwi", "gwizd"]}
    rows = [(i, " ".join(rng.choices(words[k], k=30)), k) for i, k in enumerate(["xx", "yy"] * 60)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [(0, "lumi saari talo", None), (1, "krzew drzwi", None), (2, None, None), (3, "12 !!", None), (4, "", "xx")]
    docs = spark.createDataFrame(odd, "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identify_languages(docs, model).orderBy("doc_id").collect()] == ["xx", "yy", "und", "und", "und"]
    assert [r.doc_id for r in accepted_documents(docs, model).orderBy("doc_id").collect()] == [0, 1]
    # Labelled texts that resemble nothing, made up, and one empty: they say nothing about long ones.
    short = [(i, t, "xx") for i, t in enumerate(["", "12", "qzqqz", "zzq"], 1000)]
    model = fit_languages(spark.createDataFrame(rows + short, docs.schema))
    other = " ".join(rng.choices(["huch", "pfiff", "jambe", "boeuf", "noch"], k=30))
    long = spark.createDataFrame([(0, rows[0][1], None), (1, rows[1][1], None), (2, other, None)], docs.schema)
    assert [r.doc_id for r in accepted_documents(long, model).orderBy("doc_id").collect()] == [0, 1]
    empty = fit_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, empty).collect()} == {"und"}


@pytest.mark.parametrize("known", [10, 1 << 17])
def test_word_probabilities_are_those_of_the_counts(spark, texts, known):
    docs = frame(spark, texts)
    model, vocabulary = fit_language_model(docs.where("doc_id % 5 <> 0"), known)
    # Half of the rows are sent twice and still count once.
    rows = {r.doc_id: r for r in score_texts(docs.unionByName(docs.where("doc_id % 2 = 0")), model, vocabulary).collect()}
    split = [[*"".join(c.lower() if c.isascii() else c for c in t or "").encode().split(), 0] for t in texts]
    train = [w for i, s in enumerate(split) if i % 5 for w in s]
    count = {w: train.count(w) for w in set(train)}
    for i, s in enumerate(split):
        base = sum(np.log10((count.get(w, 0) + 1) / (len(train) + len(count) + 1)) for w in s)
        assert rows[i].base_score == pytest.approx(base)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(s), sum(w in count for w in s))
        assert rows[i].score < 0


def test_the_word_before_tells_words_of_a_class_apart(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(f"a{k} b{k}" for k in rng.choices(range(300), k=200))) for i in range(1000)]
    model, vocabulary = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    every = spark.createDataFrame([(0, " ".join(f"a{k} b{k}" for k in range(300)))], "doc_id long, text string")
    (row,) = score_texts(every, model, vocabulary).collect()
    # Every second word is certain: -1.24 a token at best, and -2.3 if only its class were predicted.
    assert row.score / row.n_tokens > -1.9


def test_toxic_words_are_found_anywhere_in_a_text(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(500):
        text = rng.choices(words, k=rng.randint(20, 200))
        if i % 4 == 0:
            text[rng.randrange(len(text))] = rng.choice(["vilex", "grubbo"])  # made-up insults
        rows.append((i, " ".join(text), float(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic double")
    network = fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(1000, None, None), (1001, "", None)], docs.schema)
    score = {r.doc_id: r.score for r in toxicity(docs.unionByName(odd), network).collect()}
    right = [(score[i] >= 0.5) == (i % 4 == 0) for i in range(400, 500)]
    assert np.mean(right) > 0.95 and score[1000] == score[1001] < 0.5
