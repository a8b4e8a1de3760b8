"""Drop boilerplate lines that recur across documents, by log-template parsing.

Lines are sorted into a tree of fixed depth by their number of words and their
leading words. Within a leaf, lines that agree in most places share a template,
whose other places become variable fields. Lines of templates that recur in many
surroundings are removed from all documents.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.storage import stored

LEADING_WORDS = 3
MIN_AGREEMENT = 0.7
MIN_SURROUNDINGS = 10
#: Documents with less text of their own than this are near copies of others.
MIN_OWN_SHARE = 0.2
#: A line is known again by this many words at its beginning or its end.
END_WORDS = 8
FIELD = "<*>"
WORD_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*"
#: Lines of one leaf are parsed in this many groups, whose templates are then joined.
LEAF_GROUPS = 16
#: Narrow rows, below 100 bytes each, that are sent to every executor; larger tables are joined by shuffle.
BROADCAST_ROWS = 500_000


def _lines(text: Column) -> Column:
    """Each line with its masked form and a hash of how it begins.

    Words with a digit are variable fields from the start.
    """

    def described(lines: Column) -> Column:
        return F.transform(
            lines,
            lambda line: F.struct(
                F.trim(F.regexp_replace(line, WORD_WITH_DIGIT, FIELD)).alias("masked"),
                F.xxhash64(F.substring_index(line, " ", 2)).alias("opening"),
            ),
        )

    # As a lambda's argument the split text is computed once, not again for each line.
    return F.transform(F.array(F.split(F.coalesce(text, F.lit("")), "\n")), described)[0]


def parse_templates(lines: list[str], min_agreement: float = MIN_AGREEMENT) -> list[str]:
    """The template of each line; all lines have the same number of words."""
    templates: list[list[str]] = []
    chosen = []
    for line in lines:
        words = line.split()
        best, most = -1, min_agreement * len(words)
        for i, template in enumerate(templates):
            same = sum(a == b for a, b in zip(words, template, strict=True))
            if same >= most:
                best, most = i, same + 0.5
        if best < 0:
            templates.append(words)
            best = len(templates) - 1
        else:
            templates[best] = [
                a if a == b else FIELD for a, b in zip(words, templates[best], strict=True)
            ]
        chosen.append(best)
    return [" ".join(templates[i]) for i in chosen]


def _parse(lines: DataFrame, *by: str) -> DataFrame:
    """Add ``template`` to distinct ``line`` values, parsed per group."""

    def parse(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("line")
        return group.assign(template=parse_templates(group["line"].tolist()))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.schema)
    return lines.groupBy(*by).applyInPandas(parse, f"{fields}, template string")


def _sized(df: DataFrame) -> DataFrame:
    """Mark a written table for broadcast if it is known to be small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def masked_lines(docs: DataFrame, row_col: str, text_col: str = "text") -> DataFrame:
    """Every line with a word: its place, masked form, leaf of the tree, and hashes.

    The hashes tell the line, its opening, its head and its tail. Once this table is
    written, lines are compared by these short columns; their text stays where it is.
    """
    words = F.split("masked", r"\s+")
    ends = [F.xxhash64(F.substring_index("masked", " ", n)) for n in (END_WORDS, -END_WORDS)]
    return (
        docs.select(row_col, F.posexplode(_lines(F.col(f"`{text_col}`"))).alias("at", "x"))
        .select(F.col(row_col).alias("row"), "at", "x.masked", "x.opening")
        .where("masked <> ''")
        .withColumn("leaf", F.xxhash64(F.size(words), F.slice(words, 1, LEADING_WORDS)))
        .withColumn("line_id", F.xxhash64("masked"))
        .withColumn("head", ends[0])
        .withColumn("tail", ends[1])
        .withColumn("size", F.length("masked"))
    )


def with_surroundings(lines: DataFrame, min_surroundings: int = MIN_SURROUNDINGS) -> DataFrame:
    """``leaf``, ``line_id`` and ``surrounding`` of all ``masked_lines``.

    The lines of a fixed block always have the same neighbours. So a line's
    surroundings are the nearest lines above and below that are the document's own,
    that is, whose beginning and end are both rare. Near copies would differ in
    them by their edits; a document with hardly any text of its own therefore counts
    by the recurring lines next to the line alone.
    """
    known = stored(
        lines.select(F.explode(F.array_distinct(F.array("head", "tail"))).alias("words"))
        .groupBy("words")
        .count()
        .where(F.col("count") >= min_surroundings)
        .select("words"),
        "recurring-line-ends",
    )
    parts = lines.select("row", "at", "leaf", "line_id", "opening", "head", "tail", "size")
    for end in ("head", "tail"):
        found = known.select(F.col("words").alias(end), F.lit(True).alias(f"{end}_known"))
        parts = parts.join(_sized(found), end, "left")
    own = F.col("head_known").isNull() & F.col("tail_known").isNull()
    in_row = Window.partitionBy("row")
    placed = (
        parts.select(
            "row",
            "at",
            "leaf",
            "line_id",
            "size",
            F.when(own, F.col("opening")).alias("own"),
            F.when(F.col("head_known"), F.col("head")).otherwise(0).alias("common"),
        )
        .withColumn("own_size", F.when(F.col("own").isNotNull(), F.col("size")).otherwise(0))
        .withColumn("own_share", F.sum("own_size").over(in_row) / F.sum("size").over(in_row))
    )
    near = [F.expr(f"{f}(common, 1, 0L) over (partition by row order by at)") for f in ("lag", "lead")]
    far = [
        F.expr(f"coalesce({f}(own) ignore nulls over (partition by row order by at), 0L)")
        for f in ("lag", "lead")
    ]
    return (
        placed.withColumns(dict(zip(("above", "below", "own_above", "own_below"), near + far, strict=True)))
        .withColumn(
            "surrounding",
            F.when(F.col("own_share") >= MIN_OWN_SHARE, F.xxhash64("own_above", "own_below"))
            .otherwise(F.xxhash64("above", "below")),
        )
        .select("leaf", "line_id", "surrounding")
    )


def recurring_lines(lines: DataFrame, min_surroundings: int = MIN_SURROUNDINGS) -> DataFrame:
    """``line_id`` and ``template`` of all ``masked_lines`` that are boilerplate.

    A template counts once for each of its different surroundings. Boilerplate
    stands in a new place in every document, whereas the lines of copied documents
    keep their surroundings, so copies lose no text here.
    """
    places = stored(with_surroundings(lines, min_surroundings).distinct(), "line-surroundings")
    leaves = stored(
        places.select("leaf", "surrounding")
        .distinct()
        .groupBy("leaf")
        .count()
        .where(F.col("count") >= min_surroundings)
        .select("leaf"),
        "recurring-leaves",
    )
    seen = places.join(_sized(leaves), "leaf")
    # Only these leaves' lines are compared as text.
    texts = lines.join(_sized(leaves), "leaf").select("leaf", F.col("masked").alias("line")).distinct()
    # Each leaf is parsed in groups first, so a leaf with a great part of all lines
    # is spread over tasks; only the groups' templates meet.
    group = F.pmod(F.xxhash64("line"), F.lit(LEAF_GROUPS))
    parsed = stored(
        _parse(texts.withColumn("part", group), "leaf", "part")
        .select("leaf", "line", F.xxhash64("line").alias("line_id"), F.col("template").alias("local")),
        "line-templates",
    )
    joined = _parse(parsed.select("leaf", F.col("local").alias("line")).distinct(), "leaf").select(
        "leaf", F.col("line").alias("local"), "template"
    )
    templates = stored(
        parsed.join(joined, ["leaf", "local"]).select("leaf", "line_id", "template"), "line-templates"
    )
    recurring = (
        seen.join(templates, ["leaf", "line_id"])
        .select("leaf", "template", "surrounding")
        .distinct()
        .groupBy("leaf", "template")
        .count()
        .where(F.col("count") >= min_surroundings)
    )
    return templates.join(recurring, ["leaf", "template"]).select("line_id", "template")


def drop_recurring_lines(
    docs: DataFrame, text_col: str = "text", min_surroundings: int = MIN_SURROUNDINGS
) -> DataFrame:
    """``docs`` without boilerplate lines, and ``n_dropped`` for each document.

    Documents without such a line are returned unchanged, and so are null and empty
    texts. Repeated rows are treated alike. An input column ``n_dropped`` is replaced.
    """
    docs = docs.drop("n_dropped").withColumn("__row", F.monotonically_increasing_id())
    lines = stored(masked_lines(docs, "__row", text_col), "masked-lines")
    dropped = stored(
        recurring_lines(lines, min_surroundings).select("line_id").distinct(),
        "dropped-lines",
    )
    places = (
        lines.select(F.col("row").alias("__row"), "at", "line_id")
        .join(_sized(dropped), "line_id")
        .groupBy("__row")
        .agg(F.collect_set("at").alias("__dropped"))
    )
    places = stored(places, "dropped-places")
    kept = F.array_join(
        F.filter(
            F.split(F.col(f"`{text_col}`"), "\n"),
            lambda line, i: ~F.array_contains("__dropped", i),
        ),
        "\n",
    )
    return (
        docs.join(_sized(places), "__row", "left")
        .withColumn("n_dropped", F.when(F.col("__dropped").isNotNull(), F.size("__dropped")).otherwise(0))
        .withColumn(
            text_col, F.when(F.col("__dropped").isNotNull(), kept).otherwise(F.col(f"`{text_col}`"))
        )
        .drop("__row", "__dropped")
    )
