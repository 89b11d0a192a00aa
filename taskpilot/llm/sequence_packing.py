"""Pack tokenized documents into training sequences by vector best fit.

Each sequence has room for tokens, for documents and for attention cost (the
sum of squared piece lengths).  Pieces go, longest first, to the open sequence
that can take them within all three and is left with the smallest weighted
norm of what remains.  Pieces are dealt evenly into groups that pack on their
own; with thousands of pieces in each, a group wastes at most part of a few
sequences.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import materialize
from .text_arrays import TextBlock
from .text_columns import add_text_columns
from .token_counts import ENCODED_BYTES, encoder

END_ID = 0
GROUP_PIECES = 10_000


@dataclass(frozen=True)
class SequenceLimits:
    """What a sequence can hold, and how much each kind of room left counts."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)


def cut_documents(
    docs: DataFrame, tokenizer_path: str, keep: dict[str, Column], length: int = 2048, text: str = "text"
) -> DataFrame:
    """``keep`` with a row for each piece: ``piece``, ``start``, ``length`` and the CRC-32 of its ids.

    A document's ids are those of its whole text and ``END_ID``; every piece but the last has ``length`` ids.
    """

    def cut(block: TextBlock):
        places, first, ids, pieces = encoder(tokenizer_path).encode(block)
        sizes, sums = [], []
        for r in range(block.rows):
            own = places[pieces[r] : pieces[r + 1]]
            n = first[own + 1] - first[own]
            at = np.repeat(first[own] - np.concatenate([[0], np.cumsum(n)[:-1]]) if len(n) else n, n)
            whole = np.append(ids[at + np.arange(len(at))], np.uint32(END_ID)).astype("<u4")
            parts = [whole[i : i + length] for i in range(0, len(whole), length)]
            sizes.append([len(p) for p in parts])
            sums.append([zlib.crc32(p.tobytes()) for p in parts])
        return sizes, sums

    found = add_text_columns(docs, text, keep, "_lengths array<long>, _sums array<long>", cut, ENCODED_BYTES)
    rows = found.select(*keep, F.posexplode(F.arrays_zip("_lengths", "_sums")).alias("piece", "_part"))
    return rows.select(
        *keep,
        "piece",
        (F.col("piece").cast("long") * length).alias("start"),
        F.col("_part._lengths").alias("length"),
        F.col("_part._sums").alias("ids_crc32"),
    )


def best_fit(lengths: np.ndarray, limits: SequenceLimits) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.  Equal pieces go in their given order."""
    capacity = np.array([limits.tokens, limits.documents, limits.attention], float)
    weights = np.array(limits.weights)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room, number = np.zeros((3, 1024)), np.zeros(1024, np.int64)
    open_now = made = 0
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        need = np.array([n, 1, n * n], float)
        left = room[:, :open_now] - need[:, None]
        fits = np.flatnonzero(left.min(axis=0) >= 0) if open_now else ()
        if len(fits):
            norm = weights @ (left[:, fits] / capacity[:, None]) ** 2
            b = fits[norm.argmin()]
        else:
            if (need > capacity).any():
                raise ValueError(f"a piece of {n} tokens fits no sequence")
            if open_now == len(number):
                room, number = np.hstack([room, np.zeros_like(room)]), np.append(number, np.zeros_like(number))
            b = open_now
            room[:, b], number[b] = capacity, made
            open_now, made = open_now + 1, made + 1
        sequence[i], offset[i] = number[b], limits.tokens - room[0, b]
        room[:, b] -= need
        if room[0, b] < 1 or room[1, b] < 1:
            open_now -= 1
            room[:, b], number[b] = room[:, open_now], number[open_now]
    return sequence, offset


def pack_pieces(pieces: DataFrame, limits: SequenceLimits | None = None, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``; sequences have no gaps.

    ``pieces`` is stored first, because its count sets the number of groups.
    """
    limits = limits or SequenceLimits()
    stored = materialize(pieces, "sequence-pieces")
    groups = -(-stored.count() // group_pieces) or 1
    schema = StructType([*stored.schema.fields, *StructType.fromDDL("sequence_id long, offset long").fields])

    def pack(table: pa.Table) -> pa.Table:
        group = table.column("_group")[0].as_py()
        table = table.drop_columns(["_group"]).sort_by([(c, "ascending") for c in order])
        sequence, offset = best_fit(table.column("length").to_numpy(), limits)
        table = table.append_column("sequence_id", pa.array(sequence + (group << 32)))
        return table.append_column("offset", pa.array(offset))

    order = stored.columns
    dealt = stored.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(pack, schema)
