"""Token counts, packing, source mixes, chat formatting and the whole pipeline."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from taskpilot.llm import chat_format, sequence_packing, source_mix, token_counts

from .helpers import documents, ids, made_up_texts, words

# Made up to meet every place where texts are split before encoding.
TRICKY = [
    "it's  they're 'quoted' &'s (the) x_y a1b2 3.14 don't'", "<|endoftext|> a<|endoftext|>b <|endo ftext|>", "tab\tnew\n\n  line \r\n x ",
    "café, naïve—dash  nbsp   em　 wide", "é , İ ́x ​", "###$$$abc&&&def  ghi", " lead", "trail ",
]


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_equal_the_tokenizer(spark, name):
    path, plain = tokenizer(name)
    r = random.Random(6)
    mixed = ["".join(r.choices("aB'| \n.,1é <>_&", k=40)) for _ in range(400)]
    texts = made_up_texts() + TRICKY + mixed
    for row in token_counts.count_tokens(documents(spark, texts), path, ids()).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(plain.encode(text, add_special_tokens=False).ids)), text[:80]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_white_space_before_special_strings(spark, name):
    """Made-up texts full of white space, special strings and parts of them."""
    path, plain = tokenizer(name)
    r = random.Random(8)
    parts = ["<|endoftext|>", "<|endoftext", "|>", "<|startoftext|>", "\n", " ", "\t", "a", "two", ".", "é", "\u3000"]
    texts = ["one\n\n<|endoftext|>two", *["".join(r.choices(parts, k=r.randint(1, 12))) for _ in range(3000)]]
    for row in token_counts.count_tokens(documents(spark, texts), path, ids()).collect():
        assert row.n_tokens == len(plain.encode(texts[row.doc_id], add_special_tokens=False).ids), texts[row.doc_id]


def test_packed_pieces_hold_all_ids(spark):
    path, plain = tokenizer("word_bpe_49k.json")
    texts = made_up_texts()
    pieces = sequence_packing.cut_documents(documents(spark, texts), path, ids())
    rows = sequence_packing.pack_pieces(pieces).distinct().collect()
    found, places, total = defaultdict(dict), defaultdict(set), 0
    for r in rows:
        found[r.doc_id][r.piece] = (r.start, r.length, r.ids_crc32)
        places[r.sequence_id].add((r.offset, r.length))
    for i, text in enumerate(texts):
        whole = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        parts = [whole[k : k + 2048] for k in range(0, len(whole), 2048)]
        assert found[i] == {k: (2048 * k, len(p), zlib.crc32(p.tobytes())) for k, p in enumerate(parts)}
        total += len(whole)
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(places) <= total / 2048 + 2


def test_every_limit_of_a_sequence_holds():
    lengths = np.random.default_rng(8).integers(1, 60, 500)
    limits = sequence_packing.SequenceLimits(tokens=100, documents=4, attention=3500)
    sequence, offset = sequence_packing.best_fit(lengths, limits)
    for s in np.unique(sequence):
        at = np.flatnonzero(sequence == s)
        own = lengths[at[np.argsort(offset[at])]]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 3500
        assert (np.sort(offset[at]) == np.cumsum(own) - own).all()


def test_targets_share_what_full_sources_leave():
    # shares of 150 by weights 3, 1, 2 are 75, 25, 50; "a" stops at 20, and 130 go to the others 1 to 2
    targets = source_mix.source_targets({"a": 10, "b": 30, None: 60}, (3, 1, 2), 1.5)
    assert targets == pytest.approx({"a": 20, "b": 130 / 3, None: 260 / 3})


def test_budgets_are_met_exactly():
    r = np.random.default_rng(9)
    for _ in range(200):
        lengths = np.unique(r.integers(0, 400, 30))
        counts = r.integers(1, 9, len(lengths))
        budget = int(r.integers(0, lengths @ counts + 1))
        taken = source_mix.fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert budget - 3 <= lengths @ taken <= budget or budget < 400


def test_budgets_are_as_near_as_can_be():
    """Small sources, half of them with one very long document, against every sum of their lengths."""
    r = np.random.default_rng(4)
    for i in range(300):
        lengths = np.unique(np.append(r.integers(0, 60, 5), [500] if i % 2 else []))
        counts = np.where(lengths == 500, 1, r.integers(1, 11, len(lengths)))
        sums = {0}
        for length, n in zip(lengths.tolist(), counts.tolist(), strict=True):
            sums = {s + length * k for s in sums for k in range(n + 1)}
        budget = int(r.integers(0, lengths @ counts + 1))
        taken = source_mix.fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert lengths @ taken == max(s for s in sums if s <= budget)


def test_mix_of_odd_documents(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BUCKET_ROWS", 2)
    texts = made_up_texts() + ["one two three"] * 40
    docs = documents(spark, texts)
    first, again = (source_mix.mix_sources(docs, ids() | {"source": F.col("source")}).collect() for _ in range(2))
    assert sorted(first, key=str) == sorted(again, key=str) and len(first) == docs.count()
    taken, target = defaultdict(int), {}
    for r in first:
        assert r.size == len(words(texts[r.doc_id])) and 0 <= r.times <= 2
        taken[r.source] += r.times * r.size
        target[r.source] = r.target
    for source, words_wanted in target.items():
        assert taken[source] == pytest.approx(words_wanted, abs=200)


def test_chats_survive_formatting(spark):
    r = random.Random(10)
    # made-up turns out of the template's own marks
    pieces = ["### ", "#", "\\", "</turn>\n", "</", ":\n", "\n", "assistant", " hi ", "$1", "é"]
    rows = [(i % 9, i, r.choice(["user", "assistant", ":\n", "a\\", None]), "".join(r.choices(pieces, k=r.randint(0, 9)))) for i in range(300)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", None)], "conv long, at long, role string, text string")
    segments = chat_format.format_conversations(turns, "conv", "at")
    found = segments.select(
        "conv",
        chat_format.read_turns(chat_format.formatted_text(F.col("segments"))).alias("turns"),
        chat_format.loss_text(F.col("segments")).alias("loss"),
    ).collect()
    for row in found:
        own = [(role or "", text or "") for conv, _, role, text in [*rows, (None, 1, "user", None)] if conv == row.conv]
        assert [tuple(t) for t in row.turns] == own
        assert row.loss == "".join(t for role, t in own if role == "assistant")


def test_layouts_become_the_same_turns(spark):
    want = [("user", "q"), ("assistant", "a")]
    samples = [
        ("prompt string, response string, id int", ("q", "a", 1)),
        ("instruction string, input string, output string", ("q", None, "a")),
        ("messages array<struct<role:string,content:string>>", ([("user", "q"), ("assistant", "a")],)),
        ("conversations array<struct<from:string,value:string>>", ([("human", "q"), ("gpt", "a")],)),
    ]
    for schema, row in samples:
        records = spark.createDataFrame([row], schema)
        assert [tuple(t) for t in records.select(chat_format.canonical_turns(records)).first()[0]] == want
    unknown = spark.createDataFrame([("x",)], "title string")
    assert unknown.select(chat_format.canonical_turns(unknown)).first()[0] == []


def test_pipeline_keeps_the_columns_and_packs_the_rest(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert packed.count() > 100
