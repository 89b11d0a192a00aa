"""Linked documents, repeated strings and fingerprints against plain code."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from taskpilot.llm import jaccard_join, quality_model, repeated_text, spot_signatures
from taskpilot.llm.graph import connected_components
from taskpilot.llm.signature_tree import SignatureTree
from taskpilot.llm.suffix_array import suffix_array

from .helpers import documents, ids, made_up_texts, words


def shingle_set(text, width):
    w = words(text)
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def plain_components(sets, percent):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_components_match_all_pairs(spark, width, percent):
    texts = made_up_texts()
    found = jaccard_join.link_documents(documents(spark, texts), ids(), width, percent).distinct().collect()
    sets = [shingle_set(t, width) for t in texts]
    want = plain_components(sets, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), want[i]) for i, s in enumerate(sets)
    }


def test_a_large_family_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 8)
    r = random.Random(1)
    base = [f"w{i}" for i in range(80)]
    texts = []
    for _ in range(70):
        own = list(base)
        for _ in range(r.randint(0, 4)):
            own[r.randrange(80)] = f"e{r.random()}"
        texts.append(" ".join(own[: r.randint(60, 80)]))
    found = jaccard_join.link_documents(documents(spark, texts), ids(), 3, 80).collect()
    want = plain_components([shingle_set(t, 3) for t in texts], 80)
    assert {x.doc_id: x.component_id for x in found} == dict(enumerate(want))


def test_sets_of_a_large_family_are_picked_before_their_keys_are_laid_out(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(jaccard_join, "materialize", lambda df, label: plans.append(df) or df)
    filled = spark.createDataFrame([(1, [5, 6, 7]), (1, [5, 6, 7]), (2, [5, 8]), (3, [6, 8])], "set_hash long, keys array<long>")
    large = spark.createDataFrame([(1,), (2,)], "set_hash long")
    shared = spark.createDataFrame([(5, 1), (6, 1)], "key long, a long")
    found = jaccard_join._large_family_keys(filled, large, shared).collect()
    assert sorted((r.key, r.set_hash) for r in found) == [(5, 1), (5, 2), (6, 1)]
    plan = plans[0]._jdf.queryExecution().optimizedPlan().toString().splitlines()
    picked = next(i for i, line in enumerate(plan) if "Join" in line and "set_hash" in line)
    assert picked > next(i for i, line in enumerate(plan) if "Generate explode" in line)


def test_one_row_of_each_group_stays(spark):
    texts = ["a b c d e f g"] * 3 + ["p q r s t u v", None, ""]
    kept = jaccard_join.keep_one_of_each(documents(spark, texts)).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == [0, 3, 4, 5]


def test_signature_tree_finds_every_link():
    r = np.random.default_rng(5)
    base = r.integers(0, 1 << 63, 400, dtype=np.uint64)
    sets = [np.unique(r.choice(base, int(n), replace=False)) for n in r.integers(1, 400, 200)]
    links = SignatureTree(sets, 70).find_links()
    root = list(range(len(sets)))
    for a, b in links:
        root = [root[a] if x == root[b] else x for x in root]
    want = plain_components([set(s.tolist()) for s in sets], 70)
    assert len(set(zip(root, want, strict=True))) == len(set(want)) == len(set(root))


def test_components_of_a_chain_and_an_empty_graph(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (61, 60)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {i: 0 for i in range(41)} | {60: 60, 61: 60}
    assert connected_components(chain.limit(0)).count() == 0


def test_suffix_array_is_the_sorted_order():
    r = random.Random(2)
    for _ in range(3000):
        text = [r.randint(0, r.randint(1, 4)) for _ in range(r.randint(0, 16))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def plain_removal(texts):
    size = repeated_text.LENGTH
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    for t in texts:
        kept = np.ones(len(t), bool)
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                kept[i : i + size] = False
        gone = np.concatenate([[0], ~kept])
        yield len(t), int((~kept).sum()), int((np.diff(gone) == 1).sum()), np.frombuffer(t, np.uint8)[kept].tobytes()


@pytest.mark.parametrize("limit", [10**6, 0])
def test_repeated_strings_are_removed(spark, monkeypatch, limit):
    monkeypatch.setattr(repeated_text, "BROADCAST_PLACES", limit)
    texts = [t if not t or len(t) < 50_000 else t[:20_000] for t in made_up_texts()]
    found = repeated_text.remove_repeats(documents(spark, texts), ids()).collect()
    raw = [(t or "").encode() for t in texts]
    want = list(plain_removal([*raw, raw[4]]))
    rows = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found)
    assert rows == Counter((i, *w) for i, w in zip([*range(len(texts)), 4], want, strict=True))


def test_unrelated_texts_with_the_same_key_stay(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a), (5, f"{a} end"), (5, b), (7, c), (7, d), (7, d), (7, f"{d} end"), (8, ""), (8, "")]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = Counter((r.doc_id, r.text.removesuffix(" end")) for r in kept)
    assert found == Counter([(1, a), (5, b), (7, c), (7, d), (8, "")])


def test_contexts_of_a_common_passage_are_dealt_to_groups(spark, monkeypatch):
    count_strings = repeated_text.count_strings

    def bounded(anchors, *rest):
        assert len(anchors) < 100
        return count_strings(anchors, *rest)

    monkeypatch.setattr(repeated_text, "GROUP_CONTEXTS", 10)
    monkeypatch.setattr(repeated_text, "count_strings", bounded)
    r = random.Random(6)
    passage, *sides = ("".join(r.choices("abcdefgh ", k=k)) for k in [230, *[150] * 40])
    texts = []
    for _ in range(300):
        # some neighbours of the passage agree for a stretch, on one side or both
        left, right = r.choice(sides)[r.randrange(150) :], r.choice(sides)[: r.randrange(150)]
        texts.append(f"{r.random()}{left}{passage}{right}{r.random()}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeated_text.remove_repeats(docs, ids()).collect()
    want = plain_removal([t.encode() for t in texts])
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == dict(enumerate(want))


def test_fingerprints_follow_the_text(spark):
    texts = made_up_texts()
    found = spot_signatures.fingerprint_documents(documents(spark, texts)).collect()
    assert len(found) == len(texts) + 1
    by_id = {r.doc_id: r for r in found}
    plain = [t or "" for t in texts]
    for i, t in enumerate(plain):
        if i in (3, 4):  # the repeated row follows itself
            continue
        half = len(t) // 2
        edited = t[: len(t) - half] + plain[(i + 1) % len(plain)][:half]
        assert by_id[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = (set(spot_signatures.read_fingerprint(x)) for x in (by_id[i].fingerprint, by_id[i].edited_fingerprint))
        assert by_id[i].near_edited == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
    prints = {}
    for i, t in enumerate(plain):
        assert prints.setdefault(t, by_id[i].fingerprint) == by_id[i].fingerprint


def test_empty_tables(spark):
    none = documents(spark, made_up_texts()).limit(0)
    assert jaccard_join.link_documents(none, ids()).count() == 0
    assert repeated_text.remove_repeats(none, ids()).count() == 0
    assert spot_signatures.fingerprint_documents(none).count() == 0


def test_linked_sets_share_a_key():
    """Small sets at the edge of a similarity of 0.8, of the shapes that leave most regions empty."""
    r = np.random.default_rng(1)
    classes = jaccard_join._classes(80)
    for common, a, b in [(12, 1, 2), (12, 0, 3), (16, 1, 3), (8, 1, 1), (30, 3, 4)] * 3000:
        hashes = r.integers(0, 2**64, common + a + b, dtype=np.uint64)
        one, other = np.sort(hashes[: common + a]), np.sort(np.append(hashes[:common], hashes[common + a :]))
        assert set(jaccard_join.region_keys(one, 80, classes).tolist()) & set(jaccard_join.region_keys(other, 80, classes).tolist())


def test_columns_named_like_those_used_inside(spark):
    texts = [" ".join(f"w{i * j}" for j in range(30)) for i in range(1, 30)] * 2
    rows = [(i, t, 1, 2, "3", "4", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int, _hash int, _key string, _label string, set_hash long")
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(29))
    labels = spark.createDataFrame([(i, i % 2, 1) for i in range(50)], "doc_id long, quality int, _key int")
    model = quality_model.train_quality_model(docs, labels)
    assert quality_model.judge_quality(docs, model, {c: docs[c] for c in docs.columns}).count() == len(texts)
