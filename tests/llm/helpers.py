"""Small made-up documents with every odd case, and plain reference code."""

from __future__ import annotations

import random
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars int, "
    "c0 string, size string, _text string, component_id string, n long"
)


def ids() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id")}


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def words(text: str | None) -> list[str]:
    return WORD.findall(lower(text or ""))


def made_up_texts(n: int = 120, seed: int = 3) -> list[str | None]:
    """Random word texts with copies, edited copies and a shared passage, then the odd ones."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdefgh", k=r.randint(2, 6))) for _ in range(300)] + ["the", "of", "Été", "größe"]
    passage = " ".join(r.choices(vocabulary, k=60))
    texts: list[str | None] = []
    for i in range(n):
        own = r.choices(vocabulary, k=r.choice([1, 2, 5, 12, 40, 150, 400]))
        kind = i % 6
        if kind == 1 and texts[-1]:
            own = texts[-1].split(" ")
            own[r.randrange(len(own))] = "edited"
        if kind == 2 and texts[-1]:
            own = texts[-1].split(" ")
        if kind == 3:
            own[len(own) // 2 : len(own) // 2] = passage.split(" ")
        texts.append(" ".join(own))
    long = " ".join(r.choices(vocabulary, k=60_000))
    odd = [None, "", " \n\t", "!!!", "x", "日本語 の 文", "one two", "One TWO", "same line\n" * 40, long, long + " end"]
    return texts + odd


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Rows with nulls in every column, one repeated row, and extra columns whose names clash."""
    rows = [
        (i, t, [None, "en", "fr"][i % 3], [None, "a", "b", "b", "b"][i % 5], len(t or ""), "x", "y", "z", "w", i)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame([*rows, rows[4]] if len(rows) > 4 else rows, SCHEMA)
