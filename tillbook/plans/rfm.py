"""Recency, frequency and monetary (RFM) metrics and quintile scores.

Scores are quintile bins over the whole customer population:

* ``R = 6 - bin(recency)`` and ``M = bin(monetary)``, where ``bin(v)`` is 1
  plus the number of inner quintile edges strictly below ``v`` (right-closed
  bins; equal values share a score);
* ``F`` bins the rank ``k`` of ``(frequency, customer_id)``, so equal
  frequencies can score differently: ``F = max(1, (5(k-1) + n-2) div (n-1))``.

Edges are exact interpolated quantiles. One distributed ranking pass orders
recency, monetary and frequency together (see
:func:`tillbook.operators.ranking.rank_within`); no window ever holds the
whole population in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import cents, cents_to_double
from tillbook.operators.ranking import (
    QUINTILE_POINTS,
    bin_by_edges,
    check_distinct_edges,
    percentile_values,
    rank_within,
)
from tillbook.plans.cleaning import CLEAN_TRANSACTIONS_SQL, money_sum, tasks_for

TOP_CUSTOMERS = 5
MARKER_DIVISOR = 50.0
#: A customer's sales are dealt to so many tasks, so that one with very many fills none.
LOTS = 8


def rfm_metrics(clean: DataFrame, unique_ids: bool = False) -> DataFrame:
    """Per customer: days since last purchase, distinct transactions, cleaned spend.

    The recency anchor is the latest date over all cleaned rows, including
    rows without a customer: a one-row aggregate (partial maxima, no shuffle
    by key) attached by broadcast.

    Nearly every transaction id is new, so sales are dealt out before repeats are joined: a
    scan task that first gathered its own distinct ids would hold almost all it reads. The
    number of partitions is given so that they aren't merged into larger ones, and grows
    with the sales, which are counted first. With ``unique_ids`` no transaction id repeats,
    and sales are added up where they are read.
    """
    anchor = clean.agg(F.max("transaction_date").alias("_anchor"))
    orders = clean.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.pmod(F.xxhash64("transaction_id"), F.lit(LOTS)).cast("int").alias("_lot"),
        "transaction_id",
        F.col("transaction_date").alias("_last"),
        cents("amount").alias("_cents"),
    )
    if not unique_ids:
        orders = (
            orders.repartition(tasks_for(clean), "customer_id", "_lot")
            .groupBy("customer_id", "_lot", "transaction_id")
            .agg(F.max("_last").alias("_last"), F.sum("_cents").alias("_cents"))
        )
    known = orders.groupBy("customer_id").agg(
        F.max("_last").alias("_last"),
        F.count("transaction_id").alias("frequency"),
        F.coalesce(cents_to_double(F.sum("_cents")), F.lit(0.0)).alias("monetary"),
    )
    return known.crossJoin(F.broadcast(anchor)).select(
        "customer_id",
        F.datediff("_anchor", "_last").cast("int").alias("recency"),
        "frequency",
        "monetary",
    )


def _stacked(metrics: DataFrame) -> DataFrame:
    """The three ranked metrics of every customer as ``(metric, v, customer_id)``.

    One projection emits the three rows of each customer (``inline`` over an
    array), so the metrics are computed once; a ``union`` of three
    selections would be planned as three separately pruned copies. The
    frequency rows also carry the customer's metrics, so the scores can be
    assembled from the ranked rows alone.
    """

    def row(metric: str, value: str, with_metrics: bool) -> F.Column:
        carried = [
            (F.col(c) if with_metrics else F.lit(None).cast(t)).alias(c)
            for c, t in (("recency", "int"), ("frequency", "bigint"), ("monetary", "double"))
        ]
        return F.struct(
            F.lit(metric).alias("metric"),
            F.col(value).cast("double").alias("v"),
            F.col("customer_id").alias("customer_id"),
            *carried,
        )

    return metrics.select(
        F.inline(
            F.array(
                row("recency", "recency", False),
                row("monetary", "monetary", False),
                row("frequency", "frequency", True),
            )
        )
    ).filter((F.col("metric") != "recency") | F.col("v").isNotNull())


def _edges(values: dict, metric: str | None) -> list[float] | None:
    if (metric, QUINTILE_POINTS[0]) not in values:
        return None
    return [values[(metric, p)][0] for p in QUINTILE_POINTS]


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Quintile scores R, F, M (1 to 5) and ``RFM_Score = 100R + 10F + M``.

    Raises ``ValueError`` if two of the six edges of recency, rank or
    monetary coincide (for example with a single customer). Ranking runs
    Spark jobs when called; the returned frame reads the ranked rows.
    """
    ranked = rank_within(_stacked(metrics), ["v", "customer_id"], group_col="metric", rank_col="k")
    values = percentile_values(ranked, "v", "k", QUINTILE_POINTS, group_col="metric")
    r_edges = _edges(values, "recency")
    m_edges = _edges(values, "monetary")
    n = values.get(("frequency", 0.0), (None, 0))[1]
    if n == 0:
        return ranked.filter(F.lit(False)).select(
            "customer_id", "recency", "frequency", "monetary",
            *[F.lit(None).cast("int").alias(c) for c in ("R", "F", "M", "RFM_Score")],
        )
    if n < 2:
        raise ValueError("frequency rank: quantile bin edges coincide (fewer than two customers)")
    if r_edges is not None:
        check_distinct_edges(r_edges, "recency")
    check_distinct_edges(m_edges, "monetary")
    f_score = F.greatest(
        F.lit(1), F.floor((F.lit(5) * (F.col("k") - 1) + F.lit(n - 2)) / F.lit(n - 1)).cast("int")
    ).cast("int")
    if r_edges is None:
        r_score = F.lit(None).cast("int")
    else:
        r_score = (F.lit(6) - bin_by_edges(F.col("recency").cast("double"), r_edges[1:5])).cast("int")
    m_score = bin_by_edges(F.col("monetary"), m_edges[1:5])
    scored = ranked.filter(F.col("metric") == "frequency").select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        r_score.alias("R"),
        f_score.alias("F"),
        m_score.alias("M"),
    )
    return scored.withColumn(
        "RFM_Score", (F.col("R") * 100 + F.col("F") * 10 + F.col("M")).cast("int")
    )


def global_rank(metrics: DataFrame) -> DataFrame:
    """Every customer ranked 1..n by ``(frequency, customer_id)``."""
    return rank_within(
        metrics.select("customer_id", "frequency"), ["frequency", "customer_id"], rank_col="rank"
    ).select("customer_id", "frequency", F.col("rank").cast("long").alias("rank"))


def quantile_bins(metrics: DataFrame, value_col: str = "monetary") -> DataFrame:
    """Right-closed quintile bin (1-5) of each customer's ``value_col``.

    Bins are assigned on the ranked rows themselves (NULLs ranked last, with
    a NULL bin), so the metrics are computed once. Raises ``ValueError`` if
    two edges coincide.
    """
    vals = metrics.select("customer_id", value_col, F.col(value_col).cast("double").alias("v"))
    ranked = rank_within(vals, [F.col("v").asc_nulls_last(), F.col("customer_id")], rank_col="k")
    edges = _edges(percentile_values(ranked, "v", "k", QUINTILE_POINTS), None)
    if edges is None:
        return ranked.select("customer_id", value_col, F.lit(None).cast("int").alias("bin"))
    check_distinct_edges(edges, value_col)
    return ranked.select("customer_id", value_col, bin_by_edges(F.col("v"), edges[1:5]).alias("bin"))


def top_customers(metrics: DataFrame, n: int = TOP_CUSTOMERS) -> DataFrame:
    """The ``n`` customers with the highest cleaned spend, labelled by id."""
    return (
        metrics.orderBy(F.col("monetary").desc(), F.col("customer_id").asc())
        .limit(n)
        .select(
            "customer_id",
            F.col("customer_id").cast("string").alias("customer_label"),
            "monetary",
        )
    )


def rfm_scatter(scores: DataFrame) -> DataFrame:
    """Scatter-chart data: recency, frequency, marker size and score."""
    return scores.select(
        "customer_id",
        "recency",
        "frequency",
        (F.col("monetary") / F.lit(MARKER_DIVISOR)).alias("marker_size"),
        "RFM_Score",
    )


def rfm_segment_counts(scores: DataFrame) -> DataFrame:
    """Customers, total cleaned spend and mean recency per RFM score."""
    return (
        scores.groupBy("RFM_Score")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            money_sum("monetary").alias("monetary"),
            F.avg("recency").alias("avg_recency"),
        )
        .orderBy(F.col("RFM_Score").asc_nulls_first())
    )


def customer_profile(customers: DataFrame, tiers: DataFrame, scores: DataFrame) -> DataFrame:
    """One wide row per customer: attributes, spend tier and RFM scores."""
    return (
        customers.select("customer_id", "customer_name", "gender", "age", "region", "segment")
        .join(tiers.select("customer_id", F.col("segment").alias("tier")), "customer_id", "left")
        .join(
            scores.select("customer_id", "recency", "frequency", "monetary", "RFM_Score"),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            "customer_name",
            "gender",
            "age",
            "region",
            "segment",
            "tier",
            "recency",
            "frequency",
            "monetary",
            "RFM_Score",
        )
    )


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the input tables registered as views.

_METRICS_CTE = f"""
clean AS ({CLEAN_TRANSACTIONS_SQL}),
anchor AS (SELECT MAX(transaction_date) AS a FROM clean),
metrics AS (
  SELECT customer_id,
         CAST(date_diff('day', MAX(transaction_date), (SELECT a FROM anchor)) AS INTEGER) AS recency,
         COUNT(DISTINCT transaction_id) AS frequency,
         CAST(COALESCE(SUM(CAST(amount AS DECIMAL(38,2))), 0) AS DOUBLE) AS monetary
  FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""


def _bin_sql(edges: str, value: str) -> str:
    return " + ".join(["1"] + [f"CAST({edges}[{i}] < {value} AS INTEGER)" for i in range(1, 5)])


_SCORES_CTE = f"""{_METRICS_CTE},
edges AS (
  SELECT quantile_cont(CAST(recency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS re,
         quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me,
         COUNT(*) AS n
  FROM metrics
),
ranks AS (
  SELECT customer_id, row_number() OVER (ORDER BY frequency, customer_id) AS k FROM metrics
),
scores AS (
  SELECT m.customer_id, m.recency, m.frequency, m.monetary,
         CAST(6 - ({_bin_sql("e.re", "CAST(m.recency AS DOUBLE)")}) AS INTEGER) AS "R",
         CAST(greatest(1, (5 * (r.k - 1) + e.n - 2) // (e.n - 1)) AS INTEGER) AS "F",
         CAST({_bin_sql("e.me", "m.monetary")} AS INTEGER) AS "M"
  FROM metrics m JOIN ranks r ON r.customer_id = m.customer_id CROSS JOIN edges e
),
scored AS (
  SELECT *, CAST("R" * 100 + "F" * 10 + "M" AS INTEGER) AS "RFM_Score" FROM scores
)"""

RFM_METRICS_SQL = f"WITH {_METRICS_CTE} SELECT * FROM metrics"

RFM_SCORES_SQL = f"WITH {_SCORES_CTE} SELECT * FROM scored"

GLOBAL_RANK_SQL = f"""WITH {_METRICS_CTE}
SELECT customer_id, frequency,
       CAST(row_number() OVER (ORDER BY frequency, customer_id) AS BIGINT) AS rank
FROM metrics"""

QUANTILE_BINS_SQL = f"""WITH {_METRICS_CTE},
edges AS (SELECT quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me FROM metrics)
SELECT m.customer_id, m.monetary, CAST({_bin_sql("e.me", "m.monetary")} AS INTEGER) AS bin
FROM metrics m CROSS JOIN edges e"""

TOP_CUSTOMERS_SQL = f"""WITH {_METRICS_CTE}
SELECT customer_id, CAST(customer_id AS VARCHAR) AS customer_label, monetary
FROM metrics ORDER BY monetary DESC, customer_id LIMIT 5"""

RFM_SCATTER_SQL = f"""WITH {_SCORES_CTE}
SELECT customer_id, recency, frequency, monetary / 50.0 AS marker_size, "RFM_Score"
FROM scored"""

RFM_SEGMENT_COUNTS_SQL = f"""WITH {_SCORES_CTE}
SELECT "RFM_Score", COUNT(*) AS customers,
       CAST(SUM(CAST(monetary AS DECIMAL(38,2))) AS DOUBLE) AS monetary,
       AVG(recency) AS avg_recency
FROM scored GROUP BY "RFM_Score" ORDER BY 1 NULLS FIRST"""
