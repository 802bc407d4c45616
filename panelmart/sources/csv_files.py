"""Curated CSV files read with declared schemas.

Files arrive with a header row, quoted fields (with commas inside), CRLF
line ends and sometimes a byte-order mark.  Columns bind by position, as an
``INSERT … SELECT *`` would: the header's names need not match, but its
column count must.  Everything is read as text and then converted under ANSI
rules, so a value that does not convert fails the load instead of becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class LoadError(Exception):
    """A file that cannot be loaded into its table."""


def _text_schema(n: int) -> T.StructType:
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(n)])


def header_width(spark: SparkSession, path: str) -> int:
    """Number of columns of the file's header row, as Spark's CSV reader sees it."""
    return len(spark.read.option("header", False).option("multiLine", True).csv(path).columns)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV into ``schema`` by position, failing on a wrong width or value."""
    n = len(schema.fields)
    width = header_width(spark, path)
    if width != n:
        raise LoadError(f"{path}: header has {width} columns, table has {n}")
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .schema(_text_schema(n))
        .csv(path)
    )
    return raw.select(*[_convert(F.col(f"_c{i}"), f, path).alias(f.name) for i, f in enumerate(schema.fields)])


def _convert(c, field: T.StructField, path: str):
    """Text to the field's type; whole numbers must look like whole numbers, whatever the session's ANSI mode."""
    if field.dataType == T.StringType():
        return c
    s = F.trim(c)
    if isinstance(field.dataType, (T.IntegerType, T.LongType)):
        ok = s.rlike(r"^[+-]?[0-9]+$") & s.try_cast(field.dataType).isNotNull()
        bad = F.raise_error(F.concat(F.lit(f"{path}: {field.name} is not a whole number: '"), c, F.lit("'")))
        return F.when(c.isNull() | (s == ""), F.lit(None).cast(field.dataType)).when(ok, s.cast(field.dataType)).otherwise(
            bad.cast(field.dataType)
        )
    return s.cast(field.dataType)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df``'s columns by position to ``schema`` and cast to its types (strict)."""
    if len(df.columns) != len(schema.fields):
        raise LoadError(f"source has {len(df.columns)} columns, table has {len(schema.fields)}")
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


SERIES_FILE = T.StructType([T.StructField("date_text", T.StringType()), T.StructField("value_text", T.StringType())])


def read_series_file(spark: SparkSession, path: str, series_id: str, area_code: str, date_format: str) -> DataFrame:
    """A static two-column series file (date, value; any header names) as typed long rows.

    Blank dates are dropped; a date that does not parse in ``date_format``
    fails the load; values go through the strict numeral rule.
    """
    from panelmart.functions import is_blank, parse_numeral

    raw = read_csv(spark, path, SERIES_FILE).where(~is_blank("date_text"))
    d = F.trim("date_text")
    parsed = F.coalesce(
        F.try_to_date(d, date_format),
        F.raise_error(F.concat(F.lit(f"malformed date in {path}: '"), F.col("date_text"), F.lit("'"))).cast("date"),
    )
    return raw.select(
        F.lit(area_code).alias("area_code"),
        F.lit(series_id).alias("series_id"),
        parsed.alias("obs_date"),
        parse_numeral("value_text").alias("value"),
    )
