"""Prepare a training corpus: from raw documents to packed token sequences.

Each stage takes what the one before it kept and returns the columns of
``documents``; the last returns the pieces of the packed sequences.  ``run``
stores every stage's result in the shared folder and reads it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpilot.llm import jaccard_join, quality_model, repeated_text, sequence_packing, source_mix
from taskpilot.session import materialize


def _columns(docs: DataFrame) -> dict:
    return {c: F.col(f"`{c}`") for c in docs.columns}


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with a classifier trained on the folder's ``labels``."""
    model = quality_model.train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    judged = quality_model.judge_quality(docs, model, {f"doc_{c}": v for c, v in _columns(docs).items()})
    return judged.where("kept").select(*[F.col(f"`doc_{c}`").alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with five-word shingle sets of a Jaccard similarity of 0.8 or more."""
    return jaccard_join.keep_one_of_each(docs)


def remove_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the strings of 200 bytes that occur more than once; ``n_chars`` follows the text."""
    keep = {f"doc_{c}": v for c, v in _columns(docs).items() if c != "text"}
    left = repeated_text.remove_repeats(docs, keep, as_text=True)
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType)}
    return left.select(*[new.get(c, F.col(f"`doc_{c}`")).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the source mix takes it: not at all, once or twice."""
    mixed = source_mix.mix_sources(docs, {f"doc_{c}": v for c, v in _columns(docs).items()})
    taken = mixed.where("times > 0").withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return taken.select(*[F.col(f"`doc_{c}`").alias(c) for c in docs.columns])


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces with their places in sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return sequence_packing.pack_pieces(sequence_packing.cut_documents(docs, path, {"doc_id": F.col("doc_id")}))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_near_copies),
    ("repeated text", remove_repeated_text),
    ("source mix", mix_to_weights),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
