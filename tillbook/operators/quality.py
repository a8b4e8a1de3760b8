"""Load checks: key repeats, NOT NULL breaches, orphan keys, text widths and
feed type rejects.

Parquet enforces no keys or constraints, so these checks are DataFrame jobs.
Each one aggregates before it joins: orphan detection groups the child keys
first (a hot key such as the walk-in customer collapses to one row per task
before any shuffle) and then anti-joins the distinct keys with the parent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.conversions import convert_field, field_rules, field_text
from tillbook.tables import TableSpec


def duplicate_key_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row (NULL keys are not grouped): ``keys, n``."""
    not_null = None
    for k in keys:
        c = F.col(k).isNotNull()
        not_null = c if not_null is None else not_null & c
    return (
        df.filter(not_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def key_text(keys: Sequence[str]) -> F.Column:
    """A key as text: ids as digits, dates as ``yyyy-MM-dd``, parts joined by ``|``."""
    parts = [F.col(k).cast("string") for k in keys]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def duplicate_keys(tables: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Repeated primary-key values of several tables: ``table_name, key_text, n``."""
    out = None
    for name, df, keys in tables:
        part = duplicate_key_values(df.select(*keys), keys).select(
            F.lit(name).alias("table_name"), key_text(keys).alias("key_text"), "n"
        )
        out = part if out is None else out.unionByName(part)
    return out


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """NULL count of each column in one scan: ``table_name, column_name, n``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(
        f"'{table_name}' AS table_name", f"stack({len(columns)}, {stacked}) AS (column_name, n)"
    )


def null_violations(tables: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """NULLs in each declared NOT NULL column, zero counts included."""
    out = None
    for name, df, cols in tables:
        part = null_counts(df.select(*cols), name, cols)
        out = part if out is None else out.unionByName(part)
    return out


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL child values with no parent row, and the child rows holding each."""
    counts = (
        child.select(F.col(column).alias("key_value"))
        .filter(F.col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parents = parent.select(F.col(parent_key).alias("key_value"))
    return counts.join(parents, "key_value", "left_anti")


def orphan_keys(relationships: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Orphans of several relationships: ``relationship, key_value, n``.

    Each relationship is ``(label, child, child column, parent, parent key)``.
    """
    out = None
    for label, child, column, parent, pkey in relationships:
        part = orphan_values(child, column, parent, pkey).select(
            F.lit(label).alias("relationship"), F.col("key_value").cast("long"), "n"
        )
        out = part if out is None else out.unionByName(part)
    return out


def length_violations(df: DataFrame, spec: TableSpec, table_name: str | None = None) -> DataFrame:
    """Stored text longer than its column width: ``table_name, key_value, column_name, length``."""
    key = spec.key[0]
    cols = list(spec.widths)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.length(F.col(c)).alias("length"),
            F.lit(spec.widths[c]).alias("width"),
        )
        for c in cols
    ]
    return (
        df.select(F.col(key).alias("key_value"), F.inline(F.array(*structs)))
        .filter(F.col("length") > F.col("width"))
        .select(
            F.lit(table_name or spec.name).alias("table_name"),
            "key_value",
            "column_name",
            F.col("length").cast("int"),
        )
    )


def convert_feed(feed: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """A raw feed with, per column, the converted value ``c`` and ``_ok_c``.

    The raw text of each column is kept as ``_raw_c``; columns named in ``keep`` pass through.
    """
    rules = field_rules(spec)
    last = rules[-1].name
    cols = []
    for r in rules:
        text = field_text(F.col(r.name), r.name == last)
        value, ok = convert_field(text, r)
        cols += [
            F.col(r.name).alias(f"_raw_{r.name}"),
            value.alias(r.name),
            ok.alias(f"_ok_{r.name}"),
        ]
    return feed.select(*keep, *cols)


def row_ok(spec: TableSpec) -> F.Column:
    ok = None
    for f in spec.columns:
        c = F.col(f"_ok_{f}")
        ok = c if ok is None else ok & c
    return ok


def type_rejects(feed: DataFrame, spec: TableSpec, table_name: str | None = None) -> DataFrame:
    """Every failing field of a raw feed: ``table_name, key_text, column_name, value``."""
    conv = convert_feed(feed, spec)
    key = spec.key[0]
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_raw_{c}").alias("value"),
            F.col(f"_ok_{c}").alias("ok"),
        )
        for c in spec.columns
    ]
    return (
        conv.select(F.col(f"_raw_{key}").alias("key_text"), F.inline(F.array(*structs)))
        .filter(~F.col("ok"))
        .select(
            F.lit(table_name or spec.name).alias("table_name"), "key_text", "column_name", "value"
        )
    )


def upsert_changes(target: DataFrame, staged: DataFrame, spec: TableSpec) -> DataFrame:
    """What merging ``staged`` into ``target`` would do, per distinct source key.

    ``change`` is ``insert`` (key not in target), ``update`` (some source row
    differs from the target row in a non-key column, NULL-safe) or
    ``unchanged``; ``source_rows`` counts the source rows of the key.
    """
    key = spec.key[0]
    others = [c for c in spec.columns if c != key]
    src = staged.filter(F.col(key).isNotNull())
    # Only target rows whose key is in the (small) feed take part: a semi-join
    # on the feed's keys, which adaptive execution broadcasts, instead of
    # shuffling the whole dimension into the comparison.
    tgt = (
        target.join(src.select(key).distinct(), key, "left_semi")
        .select(key, *[F.col(c).alias(f"_t_{c}") for c in others])
        .withColumn("_in_target", F.lit(True))
    )
    differs = None
    for c in others:
        d = ~F.col(c).eqNullSafe(F.col(f"_t_{c}"))
        differs = d if differs is None else differs | d
    per_row = src.join(tgt, key, "left").select(
        key, F.col("_in_target").isNotNull().alias("_matched"), differs.alias("_differs")
    )
    agg = per_row.groupBy(key).agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.max("_matched").alias("_matched"),
        F.max(F.col("_differs").cast("int")).alias("_differs"),
    )
    change = (
        F.when(~F.col("_matched"), F.lit("insert"))
        .when(F.col("_differs") == 1, F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return agg.select(key, change.alias("change"), "source_rows")

