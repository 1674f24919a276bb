"""Headerless CSV text in the fixed layout of the order files.

Writing builds each line with native expressions, so the layout is exact: NULL and
'' both print as nothing, integers as plain decimals, timestamps in UTC as
``yyyy-MM-dd HH:mm:ss.f`` with trailing zeros of the fraction removed (at least one
digit kept), and only fields holding a comma, a double quote or a line break are
quoted, with inner quotes doubled. Reading takes a declared schema and never infers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_FILE_SCHEMA = "seq BIGINT, a STRING, b INT, c INT, rowtime TIMESTAMP"


def timestamp_text(ts: Column) -> Column:
    """UTC ``yyyy-MM-dd HH:mm:ss.f``: the fraction without trailing zeros, at least one digit."""
    # The session time zone is UTC (see rillet.session.prepare).
    full = F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, "0{1,5}$", "")


def csv_field(value: Column, data_type: T.DataType) -> Column:
    """One CSV field: empty for NULL, quoted only when it holds a comma, quote or line break."""
    if isinstance(data_type, T.TimestampType):
        text = timestamp_text(value)
    else:
        text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))


def csv_lines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One ``line`` per row with the given columns in order."""
    columns = list(columns or df.columns)
    fields = [csv_field(F.col(c), df.schema[c].dataType) for c in columns]
    return df.select(F.concat_ws(",", *fields).alias("line"))


def write_csv_lines(lines: DataFrame, folder: str) -> None:
    """Write a folder of headerless CSV text files, replacing earlier output."""
    lines.write.mode("overwrite").text(folder)


def csv_reader(spark: SparkSession, schema: str, sep: str = ",", stream: bool = False):
    reader = spark.readStream if stream else spark.read
    return (
        reader.schema(schema)
        .option("header", "false")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("timeZone", "UTC")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
    )


def read_csv(spark: SparkSession, folder: str, schema: str, sep: str = ",") -> DataFrame:
    """Read headerless CSV files with a declared schema; empty fields read as NULL."""
    return csv_reader(spark, schema, sep).csv(folder)


def copy_csv_stream(
    spark: SparkSession,
    source_folder: str,
    target_folder: str,
    checkpoint: str,
    schema: str = ORDER_FILE_SCHEMA,
    sep: str = "|",
    max_files_per_trigger: int | None = 1,
) -> None:
    """Stream a folder of headerless CSV files into ``sep``-delimited files, every row once.

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch; the
    file sink commits each batch with the checkpoint, so a restart neither loses
    nor repeats rows.
    """
    from rillet.streaming.runner import run_available

    reader = csv_reader(spark, schema, ",", stream=True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.csv(source_folder)
    run_available(
        rows,
        checkpoint,
        sink_path=target_folder,
        sink_format="csv",
        options={
            "sep": sep,
            "header": "false",
            "timeZone": "UTC",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
            "escape": '"',
            "emptyValue": "",
            # The CSV writer trims white space by default; values are kept exactly.
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        },
    )
