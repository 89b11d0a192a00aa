"""Tables that a stream keeps current by appending what each micro-batch adds.

A batch writes only its own rows.  With ``buckets``, rows are dealt to folders by
their key, and a batch that reads the log opens only the buckets it touches, so
its cost follows the batch and not the table.  Batches are kept in epochs of
``fold_every``; the first batch of an epoch starts from one folded copy of
everything before it, so a reader opens one epoch only.  A batch that renews every
row stores the table whole, and a reader starts from there.  Every attempt to write
has its own folder, and only complete ones count: a batch that died while writing
is written again, and one that is there is skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .stage_store import complete_folders, folder_names

BATCH, BUCKET = "_batch", "_bucket"
WHOLE = "-whole-"


@dataclass(frozen=True)
class BatchLog:
    """Rows of table ``root``, tagged with their batch; ``fold`` brings them down to one row for each key.

    A log with ``buckets`` declares its ``schema``, as a bucket that nothing was dealt to has no file.
    """

    spark: SparkSession
    root: str
    fold: Callable[[DataFrame], DataFrame]
    fold_every: int = 32
    buckets: int = 0
    key: str = "task_id"
    schema: str = ""

    def bucket(self) -> Column:
        """The bucket of a row."""
        return F.pmod(F.hash(F.col(self.key)), F.lit(self.buckets))

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets of ``rows``: at most ``buckets`` numbers."""
        return [r[0] for r in rows.select(self.bucket()).distinct().collect()]

    def _epoch(self, number: int) -> str:
        return f"{self.root.rstrip('/')}/epoch-{number:012d}"

    def _newest(self, before: int | None = None) -> list[str]:
        """The complete parts of the newest epoch that has any, from its last whole table on."""
        numbers = sorted((int(n.removeprefix("epoch-")) for n in folder_names(self.spark, self.root)), reverse=True)
        for number in numbers:
            if before is None or number < before:
                parts = complete_folders(self.spark, self._epoch(number))
                if parts:
                    batches = [p for p in parts if p.rsplit("/", 1)[-1].startswith("batch-")]
                    whole = max((i for i, p in enumerate(batches) if WHOLE in p.rsplit("/", 1)[-1]), default=None)
                    return parts if whole is None else batches[whole:]
        return []

    def _write(self, rows: DataFrame, epoch: int, label: str) -> None:
        path = f"{self._epoch(epoch)}/{label}-{uuid.uuid4().hex[:12]}"
        if self.buckets:
            dealt = rows.withColumn(BUCKET, self.bucket()).repartition(BUCKET)
            dealt.write.mode("errorifexists").partitionBy(BUCKET).parquet(path)
        else:
            rows.write.mode("errorifexists").parquet(path)

    def _read(self, parts: list[str], only: Collection[int] | None = None) -> DataFrame:
        if not self.buckets:
            return self.spark.read.parquet(*parts)
        if only is not None:
            wanted = {f"{BUCKET}={b}" for b in only}
            parts = [f"{p}/{n}" for p in parts for n in folder_names(self.spark, p) if n in wanted]
        schema = StructType.fromDDL(self.schema).add(BATCH, "long")
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*parts)

    def _folded(self, parts: list[str], only: Collection[int] | None = None) -> DataFrame:
        """One row for each key of ``parts``."""
        rows = self._read(parts, only)
        if self._one_whole(parts):
            return rows.drop(BATCH)
        return self.fold(rows)

    @staticmethod
    def _one_whole(parts: list[str]) -> bool:
        return len(parts) == 1 and WHOLE in parts[0].rsplit("/", 1)[-1]

    def is_whole(self) -> bool:
        """Whether the latest batch stored the whole table."""
        return self._one_whole(self._newest())

    def has_batch(self, batch_id: int) -> bool:
        there = complete_folders(self.spark, self._epoch(batch_id // self.fold_every))
        return any(p.rsplit("/", 1)[-1].startswith(f"batch-{batch_id:012d}-") for p in there)

    def is_empty(self) -> bool:
        return not self._newest()

    def append(self, batch_id: int, rows: DataFrame, whole: bool = False) -> None:
        """Add the rows of a batch, once.

        ``whole`` says that ``rows`` are all of the table, with one row for each key: earlier rows no longer count.
        """
        if self.has_batch(batch_id):
            return
        epoch = batch_id // self.fold_every
        if not whole and not complete_folders(self.spark, self._epoch(epoch)):
            earlier = self._newest(before=epoch)
            if earlier:
                folded = self._folded(earlier)
                self._write(folded.withColumn(BATCH, F.lit(epoch * self.fold_every - 1).cast("long")), epoch, "before")
        label = f"batch-{batch_id:012d}{WHOLE.rstrip('-') if whole else ''}"
        self._write(rows.withColumn(BATCH, F.lit(batch_id).cast("long")), epoch, label)

    def rows(self, only: Collection[int] | None = None) -> DataFrame:
        """What was appended since the last fold, and the folded rows before it; of the buckets ``only``, if given."""
        parts = self._newest()
        if not parts:
            raise FileNotFoundError(f"nothing is stored under {self.root}")
        return self._read(parts, only)

    def read(self, only: Collection[int] | None = None) -> DataFrame:
        """The table as it is now; of the buckets ``only``, if given."""
        parts = self._newest()
        if not parts:
            raise FileNotFoundError(f"nothing is stored under {self.root}")
        return self._folded(parts, only)
