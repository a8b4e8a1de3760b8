"""Set aside the rows that can't be loaded, so that all others can.

A row is left out if a field doesn't convert (``type``), if a required column is NULL
(``required``), or if another row has its key. Of the rows with one key the greatest
stays, comparing the fields as stored in column order with NULL lowest; the others are
listed as ``repeat`` if they equal it and as ``conflict`` if not. Which rows load so never
depends on the order or the files in which they arrive, and every key keeps one row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.quality import convert_feed, row_ok
from tillbook.session import checkpoint_root
from tillbook.sources.files import split_rows
from tillbook.tables import FEED_TARGETS, INVENTORY, TRANSACTIONS, TableSpec

FACT_TARGETS: dict[str, TableSpec] = {"txns": TRANSACTIONS, "inventory": INVENTORY}
SET_ASIDE_SCHEMA = "table_name string, reason string, fields array<string>"

#: So many repeated keys at most are sent to every executor.
BROADCAST_KEYS = 4_000_000

#: Equal rows are counted, then listed again in lots of this size.
COPIES_AT_ONCE = 65_536


def _judged(rows: DataFrame, spec: TableSpec, raw: bool) -> DataFrame:
    """The fields as stored in ``row``, the key as ``key_*`` and the ``problem``, if any."""
    if raw:
        rows = convert_feed(rows, spec)
        stored = [F.col(f"_raw_{c}").alias(c) for c in spec.columns]
        wrong_type, required = ~row_ok(spec), spec.key
    else:
        stored = [F.col(c) for c in spec.columns]
        wrong_type, required = F.lit(False), spec.not_null
    missing = F.lit(False)
    for column in required:
        missing = missing | F.col(column).isNull()
    problem = F.when(wrong_type, "type").when(missing, "required")
    keys = [F.col(c).alias(f"key_{c}") for c in spec.key]
    return rows.select(*keys, F.struct(*stored).alias("row"), problem.alias("problem"))


def repeated_keys(rows: DataFrame, spec: TableSpec, raw: bool = False) -> DataFrame:
    """The keys that several loadable rows have, counted from the key columns alone.

    They are kept in the checkpoint folder. Few of them are sent to the rows, which then
    stay where they are.
    """
    checkpoint_root(rows.sparkSession)
    keys = [f"key_{c}" for c in spec.key]
    sound = _judged(rows, spec, raw).where("problem is null")
    repeated = sound.groupBy(*keys).count().where("count > 1").select(*keys).checkpoint()
    return F.broadcast(repeated) if repeated.count() <= BROADCAST_KEYS else repeated


def accepted_rows(
    rows: DataFrame, spec: TableSpec, raw: bool = False, repeated: DataFrame | None = None
) -> DataFrame:
    """One row for each key, in the types of ``spec``; ``raw`` rows are converted text.

    ``repeated`` are the :func:`repeated_keys`, if known. Only their rows are compared.
    """
    keys = [f"key_{c}" for c in spec.key]
    repeated = repeated_keys(rows, spec, raw) if repeated is None else repeated
    sound = _judged(rows, spec, raw).where("problem is null")
    rivals = sound.join(repeated, keys, "left_semi")
    best = rivals.groupBy(*keys).agg(F.max("row").alias("row")).select("row.*")
    kept = sound.join(repeated, keys, "left_anti").select("row.*").unionByName(best)
    return split_rows(kept, spec)[0] if raw else kept


def set_aside_rows(
    rows: DataFrame, spec: TableSpec, table_name: str, raw: bool = False, repeated: DataFrame | None = None
) -> DataFrame:
    """Every row that :func:`accepted_rows` leaves out: ``table_name, reason, fields``.

    ``repeated`` are the :func:`repeated_keys`, if known. Only their rows are compared.
    Equal rows travel as one with a count, so a row sent again very often costs no more.
    """
    keys = [f"key_{c}" for c in spec.key]
    judged = _judged(rows, spec, raw)
    sound = judged.where("problem is null")
    repeated = repeated_keys(rows, spec, raw) if repeated is None else repeated
    rivals = sound.join(repeated, keys, "left_semi").groupBy(*keys, "row").agg(F.count("*").alias("n"))
    best = rivals.groupBy(*keys).agg(F.max("row").alias("best"))
    stays = F.col("row").eqNullSafe(F.col("best"))
    doubles = rivals.join(best, keys).select(
        F.when(stays, "repeat").otherwise("conflict").alias("reason"),
        "row",
        (F.col("n") - stays.cast("int")).alias("n"),
    )
    lots = (
        doubles.where("n > 0")
        .withColumn("lot", F.explode(F.expr(f"sequence(0, (n - 1) div {COPIES_AT_ONCE})")))
        .withColumn("size", F.expr(f"cast(least(n - lot * {COPIES_AT_ONCE}, {COPIES_AT_ONCE}) as int)"))
        .select("reason", "row", F.explode(F.expr("array_repeat(0, size)")).alias("copy"))
    )
    broken = judged.where("problem is not null").select(F.col("problem").alias("reason"), "row")
    fields = F.array(*[F.col(f"row.{c}").cast("string") for c in spec.columns])
    return broken.unionByName(lots.select("reason", "row")).select(
        F.lit(table_name).alias("table_name"), "reason", fields.alias("fields")
    )


def all_repeated_keys(inputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """:func:`repeated_keys` of the three feeds and both facts, by input table name."""
    found = {name: repeated_keys(inputs[name], spec, raw=True) for name, spec in FEED_TARGETS.items()}
    return found | {name: repeated_keys(inputs[name], spec) for name, spec in FACT_TARGETS.items()}


def load_quarantine(
    inputs: Mapping[str, DataFrame], repeated: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """:func:`set_aside_rows` of the three feeds and both facts, by input table name."""
    repeated = all_repeated_keys(inputs) if repeated is None else repeated
    parts = [
        set_aside_rows(inputs[name], spec, name, name in FEED_TARGETS, repeated[name])
        for name, spec in (FEED_TARGETS | FACT_TARGETS).items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
