"""Named queries over a folder's ``documents``, ``labels``, ``conversations`` and ``embeddings`` tables.

Each runs one operator of this package over a whole table and returns a row for
each document, piece or conversation, with counts and digests that show what the
operator did.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    cell_search,
    chat_format,
    interpolated_lm,
    jaccard_join,
    language_id,
    quality_model,
    repeated_text,
    sequence_packing,
    source_mix,
    spot_signatures,
    token_counts,
)

TOKEN_LIMIT = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def key_remainder(key: str, parts: int) -> Column:
    """The CRC-32 of a key's text modulo ``parts`` (null: 0), which splits rows into folds."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(parts)), F.lit(0))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by three-word shingle sets with a Jaccard similarity of 0.9 or more."""
    docs = _table(spark, folder, "documents")
    return jaccard_join.link_documents(docs, {"doc_id": F.col("doc_id")}, width=3, percent=90)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of two folds of three."""
    docs = _table(spark, folder, "documents")
    held_out = key_remainder("doc_id", 3) == 1
    prototypes = language_id.learn_prototypes(docs.where(~held_out))
    return language_id.identify_language(docs, prototypes, {"doc_id": F.col("doc_id"), "held_out": held_out})


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 150 percent, with sources weighted 3, 1 and 2 in turn, takes of each document."""
    mixed = source_mix.mix_sources(_table(spark, folder, "documents"), {"doc_id": F.col("doc_id")})
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def deduplicated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    left = repeated_text.remove_repeats(_table(spark, folder, "documents"), {"doc_id": F.col("doc_id")})
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, and how alike they are."""
    return spot_signatures.fingerprint_documents(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces of up to 2048 tokens, placed in full training sequences."""
    docs = _table(spark, folder, "documents")
    pieces = sequence_packing.cut_documents(docs, _tokenizer("word_bpe_49k.json"), {"doc_id": F.col("doc_id")})
    return sequence_packing.pack_pieces(pieces)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from six folds of seven."""
    fold = key_remainder("doc_id", 7)
    keep = {"doc_id": F.col("doc_id"), "held_out": fold == 2}
    return interpolated_lm.score_texts(_table(spark, folder, "documents"), fold != 2, fold == 3, keep)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given as one row for each turn, and digest what can be read back from the result."""
    filled = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    canonical = filled.select("conv_id", "turn", F.inline(chat_format.canonical_turns(filled)))
    formatted = chat_format.format_conversations(canonical, "conv_id", "turn").select(
        "conv_id",
        chat_format.formatted_text(F.col("segments")).alias("formatted"),
        chat_format.loss_text(F.col("segments")).alias("loss"),
    )
    read = formatted.withColumn("turns", chat_format.read_turns(F.col("formatted")))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over 1024 tokens."""
    docs = _table(spark, folder, "documents")
    counted = token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json"), {"doc_id": F.col("doc_id")})
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents")
    model = quality_model.train_quality_model(docs, _table(spark, folder, "labels"))
    return quality_model.judge_quality(docs, model, {"doc_id": F.col("doc_id")})


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 other vectors with the highest inner products with every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return cell_search.nearest_neighbours(vectors, F.col("vec_id"), F.col("embedding"), F.col("id") % 20 == 0)
