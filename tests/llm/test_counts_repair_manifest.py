"""Token counts, repaired conversations and manifests against plain calculations over rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hotcube.llm import manifest
from hotcube.llm.conversation_repair import cheapest_edits, repair_conversations
from hotcube.llm.token_counts import count_tokens


# --- token counts ---------------------------------------------------------------

ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "It's 12 o'clock, they'd SAY -- don't!!  ...",
    "a <|endoftext|> b<|startoftext|><|ENDOFTEXT|> <|endoftext|",
    "Žluťoučký kůň pěl ĎÁBELSKÉ ódy İstanbul",
    "ΟΔΥΣΣΕΥΣ Привет 你好世界 १२३ ½ \U0001f600\U0001f468‍\U0001f469",
    "J̌ é decomposed ﬁ \x1c x\x1dy \x85 z\xa0w \xad",
    "x" * 5000,
    "ab1" * 3000,
    "the quick brown fox, " * 3000,
    "\x00\x01 �",
]


@pytest.mark.parametrize("frequent", [0, 5, 1 << 17])
def test_token_counts_are_those_of_the_tokenizer(spark, frequent):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = [(i, t, "x", 1) for i, t in enumerate(ODD_TEXTS)] + [(3, "a b", "x", 1), (3, "a b", "x", 1), (None, "c d", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, n long")
    found = sorted(map(tuple, count_tokens(docs, file, frequent).collect()), key=str)
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t, _, _ in rows]
    assert found == sorted(want, key=str)
    assert count_tokens(docs.limit(0), file).count() == 0
    apart = docs.where("doc_id in (0, 5)").repartition(2, "doc_id")
    assert sorted(r.n_tokens for r in count_tokens(apart, file, frequent).collect()) == sorted(n for i, _, n in want if i in (0, 5))


# --- conversations ---------------------------------------------------------------

def cheapest_by_trying_all(roles, faults):
    """Every series of edits with at most two insertions in a row."""
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = []

    def go(i, last, cost, audit, inserted):
        if i == len(roles) and last in ("", "a"):
            best.append((cost, audit))
        if inserted < 2:
            go(i, follow[last], cost + 3, audit + "I", inserted + 1)
        if i < len(roles):
            go(i + 1, last, cost + 4, audit + "D", 0)
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                go(i + 1, follow[last], cost + 3 + extra, audit + "R", 0)
                if roles[i] == follow[last] or (roles[i] == "s" and last == ""):
                    go(i + 1, roles[i], cost + extra, audit + "K", 0)

    go(0, "", 0, "", 0)
    return min(best)


def test_the_cheapest_edits_are_found():
    for n in range(4):
        for roles in itertools.product("suax", repeat=n):
            for faults in itertools.product(("", "blank", "truncated"), repeat=n):
                assert cheapest_edits(list(roles), list(faults)) == cheapest_by_trying_all(roles, faults)
    rng = random.Random(1)
    for _ in range(60):
        n = rng.randint(4, 6)
        roles, faults = rng.choices("suuaa", k=n), rng.choices(["", "", "", "duplicate", "truncated"], k=n)
        assert cheapest_edits(roles, faults) == cheapest_by_trying_all(roles, faults)


def test_long_conversations_are_solved():
    rng = random.Random(2)
    roles, faults = rng.choices("ua", k=3000), rng.choices(["", "truncated"], [9, 1], k=3000)
    cost, audit = cheapest_edits(roles, faults)
    assert cost > 0 and len(audit) - audit.count("I") == 3000


def test_conversations_are_repaired(spark):
    # Made-up turns with faults put in.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 4, "assistant", "Two"),
        (3, None, None, None), (3, 1, "assistant", "Yes!"),
        (None, 7, "user", "Why?"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    plain = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.repaired])
    assert plain(found[1]) == (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be brief."), ("user", "Hi?"), ("assistant", "Hello.")])
    assert plain(found[2]) == (3, 0, 1, 1, 1, 7, "KDK", [("user", "One?"), ("assistant", "Two")])
    assert plain(found[3]) == (0, 1, 0, 0, 1, 7, "DIK", [("user", ""), ("assistant", "Yes!")])
    assert plain(found[None]) == (0, 0, 0, 0, 0, 3, "KI", [("user", "Why?"), ("assistant", "")])
    assert repair_conversations(turns.limit(0)).count() == 0


# --- manifests -------------------------------------------------------------------

digest = lambda text: sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """(top, siblings of each leaf as (before, after) by level), from lists alone."""
    steps, place = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, p in enumerate(place):
            start = p // 16 * 16
            steps[i].append(("".join(leaves[start:p]), "".join(leaves[p + 1 : start + 16])))
            place[i] = p // 16
        leaves = [digest("".join(leaves[i : i + 16])) for i in range(0, len(leaves), 16)]
    return leaves[0], steps


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 256, 257, 300, 4095, 4096])
def test_nodes_lie_in_van_emde_boas_order(leaves):
    height = manifest.height_of(leaves)
    places = [manifest.address(leaves, height, k, np.arange(-(-leaves // 16**k))) for k in range(height + 1)]
    assert sorted(np.concatenate(places)) == list(range(sum(map(len, places))))

    def order(level, index, levels):
        """The nodes of a subtree with its top at ``level``, halved again and again."""
        if index >= -(-leaves // 16**level):
            return []
        if levels == 1:
            return [(level, index)]
        low = levels // 2
        out = order(level, index, levels - low)
        bottom, width = level - (levels - low), 16 ** (levels - low)
        return out + [n for i in range(index * width, (index + 1) * width) for n in order(bottom, i, low)]

    assert [places[k][i] for k, i in order(height, 0, height + 1)] == list(range(sum(map(len, places))))


@pytest.mark.parametrize("sizes", [{"b": 1}, {None: 3, "a": 1, "b": 40, "é": 17}, {"big": 5000, **{f"s{i}": 1 for i in range(20)}}])
def test_proofs_are_those_of_a_plain_tree(spark, sizes):
    rows = [(i, s, digest(f"{s} {i}")) for s, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, leaf string, tree string")
    tampered = F.when(F.col("doc_id") % 7 == 2, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    leaves = leaves.withColumn("received", tampered)
    by_source = defaultdict(list)
    for _, source, leaf in rows:
        by_source[source].append(leaf)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree(by_source[s]) for s in names}
    root, upper = plain_tree([trees[s][0] for s in names])
    want = {
        leaf: (trees[s][0], root, trees[s][1][i] + upper[k]) for k, s in enumerate(names) for i, leaf in enumerate(by_source[s])
    }
    found = manifest.document_proofs(leaves).collect()
    assert {r.leaf: (r.subroot, r.root, [tuple(s) for s in r.steps]) for r in found} == want and len(found) == len(rows)
    checked = manifest.checked_documents(leaves.limit(50) if len(rows) > 1000 else leaves).collect()
    assert all(r.verified == (r.doc_id % 7 != 2) for r in checked)


def test_odd_rows_have_leaves(spark):
    rows = [(None, None, None), (None, None, None), (1, None, "é"), (1, "a", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    leaf = manifest.leaf_digest(*map(F.col, docs.columns))
    leaves = docs.withColumn("leaf", leaf).withColumn("received", leaf)
    found = manifest.checked_documents(leaves).collect()
    assert sorted(r.leaf for r in found) == sorted(map(digest, ["---", "---", "1:1-2:é", "1:11:a0:"]))
    assert all(r.verified for r in found)
    assert manifest.checked_documents(leaves.limit(0)).count() == 0
