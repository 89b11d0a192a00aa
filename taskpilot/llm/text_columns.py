"""Add columns computed from whole texts, block by block."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from .text_arrays import BLOCK_BYTES, TextBlock, text_blocks

# Texts are of any length, so Arrow batches are limited by bytes, not by rows.
BATCH_BYTES = 8 << 20


def add_text_columns(
    docs: DataFrame,
    text: str | Column,
    keep: dict[str, Column],
    added: str,
    compute: Callable[..., Sequence],
    block_bytes: int = BLOCK_BYTES,
    reads: dict[str, Column] | None = None,
) -> DataFrame:
    """``keep`` and the columns ``added`` (a DDL string) that ``compute`` gives for each block of texts.

    ``compute`` returns one array or list for each added column, with a value
    for each text.  Only ``text`` and what ``keep`` names are read from
    ``docs``, so other columns may have any name.  With ``reads``, ``compute`` also
    gets these columns of the block's rows, as a list of Arrow arrays.
    """
    column = F.col(text) if isinstance(text, str) else text
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    inputs = list((reads or {}).values())
    own = 1 + len(inputs)
    # numbered, so that no two names clash
    columns = [column.cast("string"), *inputs, *keep.values()]
    rows = docs.select(*[c.alias(f"c{i}") for i, c in enumerate(columns)])
    new = StructType.fromDDL(added)
    kept = [StructField(k, f.dataType) for k, f in zip(keep, rows.schema.fields[own:], strict=True)]
    schema = StructType([*kept, *new.fields])
    types = [f.type for f in to_arrow_schema(new)]

    def run(batches):
        for batch in batches:
            parts: list[list] = [[] for _ in types]
            for block in text_blocks(batch.column(0), block_bytes):
                more = [[c.slice(block.first, block.rows) for c in batch.columns[1:own]]] if own > 1 else []
                for part, values, kind in zip(parts, compute(block, *more), types, strict=True):
                    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
                        values = values.view(np.int64)
                    part.append(values if isinstance(values, pa.Array) else pa.array(values, kind))
            if parts[0]:
                arrays = [pa.concat_arrays(p).cast(k) for p, k in zip(parts, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[own:], *arrays], names=schema.names)
        # workers live on, and their memory counts
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)
