"""CSV and Parquet sources and sinks.

* :func:`read_typed_csv` is the warehouse bulk load: fields bound by position,
  the first line skipped, quotes honoured, values converted by the feed rules
  (:mod:`tillbook.functions.conversions`), and the load failed when more than
  ``max_errors`` lines are rejected.
* :func:`read_feed_csv` is the batch job's reader: columns bound by header
  name, the usual missing-value tokens mapped to NULL.
* :func:`write_dataset` overwrites a Parquet or headed CSV folder and counts
  the rows as they are written (no second pass).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.operators.quality import convert_feed, row_ok
from tillbook.tables import TableSpec

# Tokens read as missing values by the feed reader, besides the empty field.
MISSING_TOKENS = ("NA", "N/A", "NaN", "null", "NULL")

DEFAULT_MAX_ERRORS = 10


class LoadError(RuntimeError):
    """A load step refused its input; nothing was published."""


def _csv_reader(spark: SparkSession, line_breaks: bool = True):
    """``line_breaks`` allows them within quotes, at the price of one task per file."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("mode", "PERMISSIVE")
    )


def split_rows(feed: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Raw text rows as ``(accepted, rejected)``: typed, and as they came."""
    conv = convert_feed(feed, spec)
    ok = row_ok(spec)
    raw = [F.col(f"_raw_{c}").alias(c) for c in spec.columns]
    return conv.filter(ok).select(*spec.columns), conv.filter(~ok).select(*raw)


def stage(
    feed: DataFrame,
    spec: TableSpec,
    max_errors: int = DEFAULT_MAX_ERRORS,
    rejects_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Convert raw text rows to the types of ``spec``: ``(accepted, rejected)``.

    With ``rejects_path`` the rejected rows are written there as they came, before anything
    else happens, so they can be read after a refusal too. Raises :class:`LoadError` when
    more than ``max_errors`` rows are rejected.
    """
    accepted, rejected = split_rows(feed, spec)
    if rejects_path is None:
        bad, where = rejected.count(), ""
    else:
        bad, where = write_dataset(rejected, rejects_path), f"; see {rejects_path}"
        rejected = feed.sparkSession.read.schema(rejected.schema).parquet(rejects_path)
    if bad > max_errors:
        raise LoadError(
            f"{spec.name}: {bad} rejected rows exceed the limit of {max_errors}; nothing staged{where}"
        )
    return accepted, rejected


def read_typed_csv(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    max_errors: int = DEFAULT_MAX_ERRORS,
    enforce_widths: bool = True,
    rejects_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Bulk-load a headed CSV by column position: ``(accepted, rejected)`` lines.

    ``enforce_widths=False`` converts types only (the fact loads), leaving
    text widths to the load checks. Facts hold no line breaks within fields, so
    a large file is read by many tasks. Rejected lines are kept at ``rejects_path``.
    """
    if not enforce_widths:
        spec = replace(spec, widths={})
    lines = read_text_csv(spark, path, spec.columns, line_breaks=enforce_widths)
    return stage(lines, spec, max_errors, rejects_path)


def read_text_csv(
    spark: SparkSession, path: str, columns: list[str], line_breaks: bool = True
) -> DataFrame:
    """A headed CSV as text fields bound by position to ``columns``."""
    text = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return _csv_reader(spark, line_breaks).option("enforceSchema", True).schema(text).csv(path)


def read_feed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load headed CSV files by header name into ``schema``; missing tokens become NULL.

    All files must have the same header: one with other names or another order fails.
    """
    header = _csv_reader(spark, line_breaks=False).csv(path).schema
    raw = _csv_reader(spark, line_breaks=False).option("enforceSchema", False).schema(header).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull() | (c == F.lit("")) | c.isin(*MISSING_TOKENS)
        value = c if isinstance(f.dataType, T.StringType) else c.cast(f.dataType)
        cols.append(F.when(missing, F.lit(None).cast(f.dataType)).otherwise(value).alias(f.name))
    return raw.select(*cols)


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Overwrite ``path`` with ``df`` as Parquet or headed CSV; return rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        (
            writer.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return int(obs.get["rows"])


def read_csv_dataset(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder written by :func:`write_dataset`, by header name."""
    return read_feed_csv(spark, path, schema)
