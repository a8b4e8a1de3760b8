"""The warehouse's load checks as reports over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators import quality
from tillbook.tables import CUSTOMERS, FEED_TARGETS, PRODUCTS, STORES, TRANSACTIONS, TableSpec, Tables

# Facts checked for repeated primary keys, with their keys.
FACT_KEYS = (("txns", ("transaction_id",)), ("inventory", ("product_id", "date")))

# NOT NULL columns of the warehouse, per stored table.
NOT_NULL = (
    ("customers", ("customer_id",)),
    ("products", ("product_id",)),
    ("stores", ("store_id",)),
    ("txns", TRANSACTIONS.not_null),
    ("inventory", ("product_id", "date")),
)

# Foreign keys: (child table, child column, parent table, parent key).
RELATIONSHIPS = (
    ("txns", "customer_id", "customers", "customer_id"),
    ("txns", "store_id", "stores", "store_id"),
    ("txns", "product_id", "products", "product_id"),
    ("inventory", "product_id", "products", "product_id"),
)

DIMENSIONS: tuple[tuple[str, TableSpec], ...] = (
    ("customers", CUSTOMERS),
    ("products", PRODUCTS),
    ("stores", STORES),
)


def duplicate_keys(t: Tables) -> DataFrame:
    return quality.duplicate_keys([(n, getattr(t, n), k) for n, k in FACT_KEYS])


def null_violations(t: Tables) -> DataFrame:
    return quality.null_violations([(n, getattr(t, n), c) for n, c in NOT_NULL])


def orphan_keys(t: Tables) -> DataFrame:
    rels = [
        (f"{c}.{col}", getattr(t, c), col, getattr(t, p), pk) for c, col, p, pk in RELATIONSHIPS
    ]
    return quality.orphan_keys(rels)


def length_violations(t: Tables) -> DataFrame:
    out = None
    for name, spec in DIMENSIONS:
        part = quality.length_violations(getattr(t, name), spec, name)
        out = part if out is None else out.unionByName(part)
    return out


def type_rejects(t: Tables) -> DataFrame:
    out = None
    for feed, spec in FEED_TARGETS.items():
        part = quality.type_rejects(getattr(t, feed), spec)
        out = part if out is None else out.unionByName(part)
    return out


def data_quality_report(t: Tables) -> DataFrame:
    """One row per (table, check, column) over every load check.

    Key repeats, NOT NULL and orphan rows are listed for every checked column
    and relationship, zero counts included; type rejects only for feed
    columns with failures.
    """
    dup = None
    for name, keys in FACT_KEYS:
        part = quality.duplicate_key_values(getattr(t, name).select(*keys), keys).agg(
            F.count(F.lit(1)).alias("n")
        )
        part = part.select(
            F.lit(name).alias("table_name"),
            F.lit("duplicate_key").alias("check_name"),
            F.lit("|".join(keys)).alias("column_name"),
            "n",
        )
        dup = part if dup is None else dup.unionByName(part)
    nn = null_violations(t).select(
        "table_name", F.lit("not_null").alias("check_name"), "column_name", "n"
    )
    orphans = None
    for child, col, parent, pk in RELATIONSHIPS:
        part = quality.orphan_values(getattr(t, child), col, getattr(t, parent), pk).agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n")
        )
        part = part.select(
            F.lit(child).alias("table_name"),
            F.lit("orphan").alias("check_name"),
            F.lit(col).alias("column_name"),
            "n",
        )
        orphans = part if orphans is None else orphans.unionByName(part)
    rejects = None
    for feed, spec in FEED_TARGETS.items():
        part = (
            quality.type_rejects(getattr(t, feed), spec, feed)
            .groupBy("table_name", "column_name")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("table_name", F.lit("type_reject").alias("check_name"), "column_name", "n")
        )
        rejects = part if rejects is None else rejects.unionByName(part)
    return (
        dup.unionByName(nn)
        .unionByName(orphans)
        .unionByName(rejects)
        .orderBy("table_name", "check_name", "column_name")
    )


def inventory_balance(t: Tables) -> DataFrame:
    """Snapshots whose closing stock is not opening + purchased - sold.

    The fact stores closing stock as delivered, never derived; this check
    lists the rows where the four measures disagree (rows with a NULL measure
    cannot be checked and are left out), one output row per input row.
    """
    inv = t.inventory
    expected = (
        F.col("opening_stock").cast("long")
        + F.col("purchased").cast("long")
        - F.col("sold").cast("long")
    )
    return (
        inv.filter(
            F.col("opening_stock").isNotNull()
            & F.col("purchased").isNotNull()
            & F.col("sold").isNotNull()
            & F.col("closing_stock").isNotNull()
        )
        .select(
            "product_id",
            "date",
            "opening_stock",
            "purchased",
            "sold",
            "closing_stock",
            expected.alias("expected_closing"),
            (F.col("closing_stock").cast("long") - expected).alias("difference"),
        )
        .filter(F.col("difference") != 0)
    )


def upsert_changes(t: Tables) -> DataFrame:
    conv = quality.convert_feed(t.customer_feed, CUSTOMERS)
    staged = conv.filter(quality.row_ok(CUSTOMERS)).select(*CUSTOMERS.columns)
    return quality.upsert_changes(t.customers, staged, CUSTOMERS)


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the input tables registered as views.

DUPLICATE_KEYS_SQL = """
SELECT 'txns' AS table_name, CAST(transaction_id AS VARCHAR) AS key_text, COUNT(*) AS n
FROM txns WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'inventory', CAST(product_id AS VARCHAR) || '|' || strftime(date, '%Y-%m-%d'), COUNT(*)
FROM inventory WHERE product_id IS NOT NULL AND date IS NOT NULL
GROUP BY product_id, date HAVING COUNT(*) > 1
ORDER BY 1, 2
"""

NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
    f"COUNT(*) FILTER (WHERE {col} IS NULL) AS n FROM {table}"
    for table, cols in NOT_NULL
    for col in cols
)

ORPHAN_KEYS_SQL = (
    "\nUNION ALL\n".join(
        f"SELECT '{c}.{col}' AS relationship, c.{col} AS key_value, COUNT(*) AS n "
        f"FROM {c} c WHERE c.{col} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {p} p WHERE p.{pk} = c.{col}) GROUP BY c.{col}"
        for c, col, p, pk in RELATIONSHIPS
    )
    + "\nORDER BY 1, 2"
)

LENGTH_VIOLATIONS_SQL = (
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, {spec.key[0]} AS key_value, '{col}' AS column_name, "
        f"CAST(length({col}) AS INTEGER) AS length FROM {name} WHERE length({col}) > {width}"
        for name, spec in DIMENSIONS
        for col, width in spec.widths.items()
    )
    + "\nORDER BY 1, 2, 3"
)


def _rule_sql(col: str, spec: TableSpec, is_last: bool) -> str:
    """DuckDB: TRUE when the raw field ``col`` passes the conversion rules."""
    from pyspark.sql import types as T

    text = f"regexp_replace({col}, '\\r$', '')" if is_last else col
    trimmed = f"trim({text})"
    blank = f"({col} IS NULL OR trim({text}) = '')"
    dtype = spec.schema[col].dataType
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        sql_type = "BIGINT" if isinstance(dtype, T.LongType) else "INTEGER"
        valid = (
            f"(regexp_matches({trimmed}, '^[+-]?[0-9]+$') "
            f"AND TRY_CAST({trimmed} AS {sql_type}) IS NOT NULL)"
        )
    elif isinstance(dtype, T.DecimalType):
        digits = dtype.precision - dtype.scale
        valid = (
            f"regexp_matches({trimmed}, "
            f"'^[+-]?([0-9]{{1,{digits}}}(\\.[0-9]{{0,2}})?|\\.[0-9]{{1,2}})$')"
        )
    elif isinstance(dtype, T.DateType):
        valid = (
            f"(regexp_matches({trimmed}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"AND TRY_CAST({trimmed} AS DATE) IS NOT NULL)"
        )
    else:
        width = spec.widths.get(col)
        valid = "TRUE" if width is None else f"(length({text}) <= {width})"
    return f"({blank} OR {valid})"


def _feed_rejects_sql(feed: str, spec: TableSpec, table_label: str) -> str:
    cols = spec.columns
    key = spec.key[0]
    parts = []
    for i, c in enumerate(cols):
        ok = _rule_sql(c, spec, i == len(cols) - 1)
        parts.append(
            f"SELECT '{table_label}' AS table_name, {key} AS key_text, '{c}' AS column_name, "
            f"{c} AS value FROM {feed} WHERE NOT {ok}"
        )
    return "\nUNION ALL\n".join(parts)


TYPE_REJECTS_SQL = "\nUNION ALL\n".join(
    _feed_rejects_sql(feed, spec, spec.name) for feed, spec in FEED_TARGETS.items()
)


def feed_rules_sql(spec: TableSpec) -> str:
    """DuckDB: TRUE when every raw field of a feed row passes the conversion rules."""
    cols = spec.columns
    return " AND ".join(_rule_sql(c, spec, i == len(cols) - 1) for i, c in enumerate(cols))


def feed_converted_sql(spec: TableSpec) -> str:
    """DuckDB: the select list converting raw feed fields to the warehouse types."""
    cols = spec.columns
    conv = []
    for i, c in enumerate(cols):
        text = f"regexp_replace({c}, '\\r$', '')" if i == len(cols) - 1 else c
        dtype = spec.schema[c].dataType.simpleString().upper()
        if dtype == "STRING":
            expr = f"CASE WHEN {c} IS NULL OR trim({text}) = '' THEN NULL ELSE {text} END"
        else:
            expr = (
                f"CASE WHEN {c} IS NULL OR trim({text}) = '' THEN NULL "
                f"ELSE CAST(trim({text}) AS {dtype}) END"
            )
        conv.append(f"{expr} AS {c}")
    return ", ".join(conv)


def _accepted_sql(feed: str, spec: TableSpec) -> str:
    """DuckDB: accepted feed rows converted to the warehouse types."""
    return f"SELECT {feed_converted_sql(spec)} FROM {feed} WHERE {feed_rules_sql(spec)}"


STAGED_CUSTOMER_FEED_SQL = _accepted_sql("customer_feed", CUSTOMERS)

UPSERT_CHANGES_SQL = f"""
WITH src AS ({STAGED_CUSTOMER_FEED_SQL}),
per_row AS (
  SELECT s.customer_id, t.customer_id IS NOT NULL AS matched,
         ({' OR '.join(f's.{c} IS DISTINCT FROM t.{c}' for c in CUSTOMERS.columns[1:])}) AS differs
  FROM src s LEFT JOIN customers t ON t.customer_id = s.customer_id
  WHERE s.customer_id IS NOT NULL
)
SELECT customer_id,
       CASE WHEN NOT bool_or(matched) THEN 'insert'
            WHEN bool_or(differs) THEN 'update' ELSE 'unchanged' END AS change,
       COUNT(*) AS source_rows
FROM per_row GROUP BY customer_id ORDER BY customer_id
"""

DATA_QUALITY_REPORT_SQL = f"""
SELECT 'txns' AS table_name, 'duplicate_key' AS check_name, 'transaction_id' AS column_name,
       (SELECT COUNT(*) FROM (SELECT transaction_id FROM txns WHERE transaction_id IS NOT NULL
                              GROUP BY 1 HAVING COUNT(*) > 1)) AS n
UNION ALL
SELECT 'inventory', 'duplicate_key', 'product_id|date',
       (SELECT COUNT(*) FROM (SELECT product_id, date FROM inventory
                              WHERE product_id IS NOT NULL AND date IS NOT NULL
                              GROUP BY 1, 2 HAVING COUNT(*) > 1))
UNION ALL
SELECT table_name, 'not_null', column_name, n FROM ({NULL_VIOLATIONS_SQL})
UNION ALL
{chr(10).join(
    f"SELECT '{c}', 'orphan', '{col}', (SELECT COUNT(*) FROM {c} x WHERE x.{col} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pk} = x.{col})) UNION ALL"
    for c, col, p, pk in RELATIONSHIPS
)}
SELECT table_name, 'type_reject', column_name, COUNT(*) FROM (
{chr(10).join(
    ("UNION ALL " if i else "") + _feed_rejects_sql(feed, spec, feed)
    for i, (feed, spec) in enumerate(FEED_TARGETS.items())
)}
) GROUP BY table_name, column_name
ORDER BY 1, 2, 3
"""

INVENTORY_BALANCE_SQL = """
SELECT product_id, date, opening_stock, purchased, sold, closing_stock,
       CAST(opening_stock AS BIGINT) + purchased - sold AS expected_closing,
       CAST(closing_stock AS BIGINT) - (CAST(opening_stock AS BIGINT) + purchased - sold) AS difference
FROM inventory
WHERE opening_stock IS NOT NULL AND purchased IS NOT NULL AND sold IS NOT NULL
  AND closing_stock IS NOT NULL
  AND closing_stock <> opening_stock + purchased - sold
ORDER BY product_id, date
"""
