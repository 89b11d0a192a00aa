"""CSV exports at the edges of the pipeline: raw survey exports in, result tables out.

Readers declare their schema (no inference pass over the data) and map the
export's null tokens after the read.  Writers produce a folder of headered
CSV parts written in parallel; each part is a complete CSV file, so any
reader can take one part or the whole folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from .. import schemas
from ..functions.text import repair_mojibake, repair_mojibake_name

# Field texts that survey exports use for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null", "None")

BOM = "\ufeff"

# Records that a written part holds at most.  A file with quoted newlines is read by one task, so files stay small.
RECORDS_PER_FILE = 200_000

# Read-side null marker: an unquoted empty field is read as this text and
# then as NULL, while a quoted empty field ("") stays an empty string.
_EMPTY_FIELD = "\u0000"


def text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def read_raw_csv(spark: SparkSession, path: str, table: str, multiline: bool = True) -> DataFrame:
    """A raw survey export as text columns, null tokens mapped to NULL.

    The header must hold the declared column names of ``table`` in order
    (checked by Spark against the declared schema).  Doubled quotes inside
    quoted fields and a leading byte-order mark are handled; ``multiline``
    accepts quoted newlines, at the cost of reading each file in one task
    (exports are many part files, so the read stays parallel).
    """
    names = schemas.column_names(schemas.RAW_TABLES[table])
    df = (
        spark.read.schema(text_schema(names))
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.select([F.when(~F.col(n).isin(list(NULL_TOKENS)), F.col(n)).alias(n) for n in names])


def cast_to_stage(df: DataFrame, ddl: str) -> DataFrame:
    """Cast text columns by name to the stage schema ``ddl``.

    Integer columns also accept decimal text such as ``3.0``; an empty field
    is NULL, while a quoted empty string stays an empty string.  Missing
    columns fail at once, and so does the job at a value that its type can't
    hold; extra columns are dropped.
    """
    target = schemas.struct(ddl)
    missing = [f.name for f in target.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"stored table is missing columns: {', '.join(missing)}")
    cols = []
    for f in target.fields:
        t = f.dataType.simpleString()
        c = F.col(f.name) if t == "string" else F.when(F.col(f.name) != F.lit(""), F.col(f.name))
        if t == "string":
            v = c
        else:
            v = c.try_cast(t)
            if t in ("bigint", "int", "smallint"):
                number = c.try_cast("decimal(38,9)")
                v = F.coalesce(v, F.when(number == F.floor(number), number.try_cast(t)))
            unreadable = F.concat(F.lit(f"column {f.name} can't be read as {t}: "), c)
            v = F.when(v.isNull() & c.isNotNull(), F.raise_error(unreadable).cast(t)).otherwise(v)
        cols.append(v.alias(f.name))
    return df.select(cols)


def read_stage_csv(spark: SparkSession, path: str, ddl: str, repair_text: bool = False) -> DataFrame:
    """A stored stage table written as headered CSV, cast by column name to ``ddl``.

    With ``repair_text`` mis-decoded headers and string values are repaired
    first (Windows-1252 mojibake, up to three layers).
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("inferSchema", False)
        .option("nullValue", _EMPTY_FIELD)
        .option("emptyValue", "")
        .csv(path)
    )
    names = [n.lstrip(BOM) for n in raw.columns]
    if repair_text:
        names = [repair_mojibake_name(n) for n in names]
    raw = raw.toDF(*names)
    if repair_text:
        raw = raw.select([repair_mojibake(F.col(n)).alias(n) for n in names])
    return cast_to_stage(raw, ddl)


def read_garbled_csv(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Text columns of a stored export whose header and values may be mis-decoded (Windows-1252 mojibake).

    ``columns`` maps each header, as it should read, to the column's name here; the file's columns
    may stand in any order.  Empty fields are NULL, and all other text is kept as it is once repaired.
    """
    found = read_stage_csv(spark, path, ", ".join(f"`{header}` string" for header in columns), repair_text=True)
    return found.toDF(*columns.values())


def _csv_writer(df: DataFrame, path: str, header_bom: bool):
    out = df
    if header_bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    return (
        out.write.mode("errorifexists")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
    ), path


def write_csv_bom(df: DataFrame, path: str) -> str:
    """Write ``df`` as headered UTF-8 CSV parts that start with a byte-order mark.

    NULL is an empty field and the empty string is ``""``; fields with
    commas, quotes or newlines are quoted with doubled inner quotes.  The
    target must be a new folder (see ``stage_store`` for replacing outputs).
    """
    writer, p = _csv_writer(df, path, header_bom=True)
    writer.csv(p)
    return p


def fixed_precision(df: DataFrame, digits: int = 6) -> DataFrame:
    """Every floating column as text with exactly ``digits`` decimals; NULL stays NULL."""
    fmt = f"%.{digits}f"
    return df.select(
        [
            F.when(F.col(f.name).isNotNull(), F.format_string(fmt, F.col(f.name))).alias(f.name)
            if isinstance(f.dataType, (DoubleType, FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_csv_fixed_precision(df: DataFrame, path: str, digits: int = 6) -> str:
    """Write ``df`` as headered CSV (no byte-order mark) with floats at ``digits`` decimals."""
    writer, p = _csv_writer(fixed_precision(df, digits), path, header_bom=False)
    writer.csv(p)
    return p


def repair_stored_text(df: DataFrame) -> DataFrame:
    """Repair mis-decoded headers and string values of a stored table (Windows-1252 mojibake)."""
    cols = []
    for f in df.schema.fields:
        name = repair_mojibake_name(f.name)
        c = repair_mojibake(F.col(f.name)) if isinstance(f.dataType, StringType) else F.col(f.name)
        cols.append(c.alias(name))
    return df.select(cols)


def read_csv_text(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """A headered CSV folder read back as text columns (empty field = NULL)."""
    return (
        spark.read.schema(text_schema(names))
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _EMPTY_FIELD)
        .option("emptyValue", "")
        .csv(path)
    )


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A headered CSV folder read back with ``schema`` (columns by position)."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _EMPTY_FIELD)
        .option("emptyValue", "")
        .csv(path)
    )
