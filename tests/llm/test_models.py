"""Language identification, quality rules and the language model: exact measures and held-out accuracy."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from taskpilot.llm import interpolated_lm, language_id, quality_model, queries

from .helpers import WORD, documents, ids, made_up_texts, words


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark, folder):
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).join(langs, "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98


def test_language_of_odd_texts(spark):
    docs = documents(spark, made_up_texts())
    prototypes = language_id.learn_prototypes(docs)
    assert sorted(prototypes) == ["en", "fr"]
    found = {r.doc_id: r for r in language_id.identify_language(docs, prototypes, ids()).collect()}
    no_letters = [i for i, t in enumerate(made_up_texts()) if not any(c.isalpha() for c in t or "")]
    assert [i for i, r in sorted(found.items()) if r.lang_pred == "und"] == no_letters
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.learn_prototypes(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_language(docs, nothing, ids()).collect()} == {"und"}


def plain_measures(text):
    w, seen, again = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    windows = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
    covered = {k for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for k in range(i, i + 8)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(w), sum(map(len, w)), symbols, again, len(covered)


def test_text_measures(spark):
    texts = [*made_up_texts(), "a# $b\n\na# $b\n <x> | &\n \n" * 5]
    model = quality_model.QualityModel(np.zeros(2 * quality_model.BUCKETS), 0.0, 30.0)
    for r in quality_model.judge_quality(documents(spark, texts), model, ids()).collect():
        want = plain_measures(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert r.kept == (not r.base_failed)


def test_quality_of_documents_left_out_of_training(spark, folder):
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    used = F.col("doc_id") % 2 == 0
    model = quality_model.train_quality_model(docs, labels.where(used))
    rows = quality_model.judge_quality(docs, model, ids()).join(labels.where(~used), "doc_id").collect()
    rows = [r for r in rows if not r.base_failed]
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.95


def test_quality_without_labels_keeps_what_passes_the_rules(spark):
    docs = documents(spark, made_up_texts())
    model = quality_model.train_quality_model(docs, spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int"))
    assert all(r.kept != r.base_failed for r in quality_model.judge_quality(docs, model, ids()).collect())


def test_unigram_scores_and_held_out_gain(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = {r.doc_id: r for r in queries.document_scores(spark, folder).collect()}
    texts = {r.doc_id: [*words(r.text), None] for r in docs.collect()}
    counts = Counter(t for i, own in texts.items() if not rows[i].held_out for t in own)
    total = sum(counts.values())
    for i, own in texts.items():
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert rows[i].base_score == pytest.approx(base)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
    held = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_scores_of_odd_texts(spark):
    docs = documents(spark, made_up_texts())
    found = interpolated_lm.score_texts(docs, F.lit(True), F.col("doc_id") % 4 == 0, ids()).collect()
    assert len(found) == docs.count()
    assert all(r.score <= 0 and r.n_known == r.n_tokens for r in found)
    untaught = interpolated_lm.score_texts(docs, F.lit(False), F.lit(False), ids()).collect()
    assert {(r.n_known, r.base_score) for r in untaught} == {(0, 0.0)}


def test_mixture_weights_find_the_true_mixture():
    r = random.Random(4)
    sharp, flat = np.array([0.7, 0.2, 0.1]), np.full(3, 1 / 3)
    held = np.array([sum(r.random() < p for _ in range(20_000)) for p in 0.6 * sharp + 0.4 * flat], float)
    weights = interpolated_lm.mixture_weights([sharp, flat], held, np.zeros(3, np.int64), rounds=2000)
    assert weights[0] == pytest.approx([0.6, 0.4], abs=0.05)


def test_rare_words_are_predicted_by_the_words_before_them(spark):
    r = random.Random(8)
    names = [f"name{i}" for i in range(3000)]
    after = {a: r.sample(names, 2) for a in names}

    def text(turn):
        a, b = r.sample(names, 2)
        return f"{a} {after[a][turn]} {b} {after[b][turn]}"

    # each pair of rare words occurs a few times; the last two texts have the same words, in and out of their pairs
    a, b = names[:2]
    texts = [text(i % 2) for i in range(12_000)]
    texts += [f"{a} {after[a][0]} {b} {after[b][0]}", f"{a} {after[b][0]} {b} {after[a][0]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training = F.col("doc_id") < 12_000
    scored = interpolated_lm.score_texts(docs, training, F.col("doc_id") % 7 == 3, ids()).where(~training).collect()
    paired, unpaired = sorted(scored, key=lambda s: s.doc_id)
    assert paired.base_score == pytest.approx(unpaired.base_score)
    assert paired.score > unpaired.score + 3


def test_ngram_counts_follow_every_text(spark, monkeypatch):
    monkeypatch.setattr(interpolated_lm, "BLOCK_TOKENS", 500)
    monkeypatch.setattr(interpolated_lm, "BUCKET_TOKENS", 1000)
    texts = made_up_texts(60)[:60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    use = F.when(F.col("doc_id") % 5 == 0, interpolated_lm.SCORES).otherwise(F.col("doc_id") % 2)
    blocks = interpolated_lm.token_blocks(docs, "text", use, ids())
    answers = interpolated_lm.count_ngrams(blocks, 10_000).toArrow()
    padded = [[None, None, *words(t), None] for t in texts]
    want = [Counter(tuple(p[i - k : i + 1]) for j, p in enumerate(padded) if j % 5 for i in range(2, len(p))) for k in range(3)]
    seen = 0
    for row in blocks.toArrow().to_batches():
        for i in range(row.num_rows):
            block = pa.Table.from_batches([row.slice(i, 1)])
            own = answers.filter(pc.equal(answers.column("block"), block.column("block")[0]))
            found, first = interpolated_lm._token_counts(block, own, "total")
            for at, r in zip(first, block.column("rows")[0].as_py(), strict=False):
                p = padded[r["doc_id"]]
                for k in range(3):
                    assert found[k, at : at + len(p) - 2].tolist() == [want[k][tuple(p[j - k : j + 1])] for j in range(2, len(p))]
                seen += 1
    assert seen == len(texts)
