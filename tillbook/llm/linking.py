"""Group similar texts from shared hash buckets, without all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.storage import stored
from tillbook.llm.words import in_chunks

#: By how much the number of leaders in a bucket grows from round to round.
LEADER_GROWTH = 30
#: What a text shares with others is summed up in so many parts.
PARTS = 32
#: For texts of which nothing is known beforehand.
NO_OUTLINE = ["1D weight", "1D common", "array(1F) parts", "0D own"]

#: From texts (bytes, offsets) to their distinct shingles, the weights and the texts' ranges.
Bags = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def only_repeated(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` (a hash) stands in another row too, by one shuffle."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_repeats = None, False
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            value = table.column(column).to_numpy()
            if len(value) == 0:
                continue
            same = value[1:] == value[:-1]
            repeats = np.append(False, same) | np.append(same, False)
            # The last row waits for its right neighbour; one before it has been judged.
            repeats[0] |= held_repeats
            held, held_repeats = table.slice(len(value) - 1).to_batches()[0], bool(repeats[-1])
            yield from table.slice(0, len(value) - 1).filter(pa.array(repeats[:-1])).to_batches()
        if held is not None and held_repeats:
            yield held

    return rows.repartition(column).sortWithinPartitions(column).mapInArrow(keep, rows.schema)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` of every node in ``links`` (columns ``a`` and ``b``).

    In each round every node joins its first neighbour, and joined nodes become
    one. Nodes are ordered by id at first, which settles stars at once, and then
    by a new hash each round, which halves long chains.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "component-edges")
    roots, round_ = None, 0
    while not edges.isEmpty():

        def order(node: str, r: int = round_):
            rank = F.xxhash64(F.lit(r), node) if r else F.lit(0).cast("long")
            return F.struct(rank.alias("rank"), F.col(node).alias("id"))

        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = stored(
            both.groupBy("a")
            .agg(F.min(order("b")).alias("first"))
            .select(F.col("a").alias("id"), F.least("first", order("a"))["id"].alias("root")),
            "component-roots",
        )
        a, b = (
            joined.select(F.col("id").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab"
        )
        edges = stored(
            edges.join(a, "a")
            .join(b, "b")
            .where("a_root <> b_root")
            .select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
            .distinct(),
            "component-edges",
        )
        if roots is None:
            roots = joined
        else:
            step = joined.select(F.col("id").alias("root"), F.col("root").alias("next"))
            roots = stored(
                roots.join(step, "root", "left").select(
                    "id", F.coalesce("next", "root").alias("root")
                ),
                "component-roots",
            )
        round_ += 1
    return links.select(F.col("a").alias("id"), F.col("a").alias("root")) if roots is None else roots


def link_similar(
    buckets: DataFrame,
    texts: DataFrame,
    similar: Callable[[pa.Array, pa.Array], np.ndarray],
    bags: Bags | None = None,
    min_similarity: float = 0.0,
) -> DataFrame:
    """Classes (``id``, ``root``) of texts joined by links between bucket mates.

    ``buckets`` has ``bucket`` and ``id``, ``texts`` has ``id`` and ``text``. ``similar``
    decides for two arrays of texts. If it asks for a weighted Jaccard similarity of their
    ``bags`` of at least ``min_similarity``, many pairs are ruled out without their texts.

    At first each bucket's members are compared with one leader, the text with the least
    content of its own. While a bucket still spans several classes, more and more of its
    members become leaders, at last all of them, and each is compared with the members
    outside its own class. Only pairs whose outlines show that they can't be similar are
    left out, so two similar bucket mates always end in one class, and a large group of
    texts that merely resemble each other takes few comparisons.
    """
    # Most buckets hold one row; they are left out before anything is written.
    buckets = stored(only_repeated(buckets, "bucket"), "buckets")
    ends = buckets.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared = stored(
        buckets.join(ends.where("first <> last"), "bucket").select("bucket", "id").distinct(),
        "shared-buckets",
    )
    ids = shared.select("id").distinct()
    wanted = stored(
        texts.join(ids, "id").groupBy("id").agg(F.first("text").alias("text")), "candidate-texts"
    )
    outlines = stored(_outlines(wanted, bags), "outlines") if bags else wanted.selectExpr("id", *NO_OUTLINE)
    classes = wanted.select("id", F.col("id").alias("root"))
    pairs, leaders = None, 1
    while True:
        placed = shared.join(classes, "id")
        spread = (
            placed.groupBy("bucket")
            .agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count("*").alias("size"))
            .where("x <> y" if pairs is None else "x <> y and size > 2")
            .select("bucket", "size")
        )
        open_buckets = stored(placed.join(spread, "bucket").join(outlines, "id"), "open-buckets")
        largest = open_buckets.agg(F.max("size")).first()[0]
        if largest is None:
            return classes
        new = _possible_pairs(open_buckets, leaders, leaders >= largest, min_similarity)
        new = stored(new if pairs is None else new.join(pairs, ["a", "b"], "left_anti"), "compared-pairs")
        pairs = new.select("a", "b") if pairs is None else pairs.unionAll(new.select("a", "b"))
        # Links join whole classes, so each round only handles what it adds.
        links = stored(_verified(new, wanted, similar), "links")
        joined = connected_components(links).select(
            F.col("id").alias("root"), F.col("root").alias("next")
        )
        classes = stored(
            classes.join(joined, "root", "left").select(
                "id", F.coalesce("next", "root").alias("root")
            ),
            "classes",
        )
        if leaders >= largest:
            return classes
        leaders *= LEADER_GROWTH


def _outlines(texts: DataFrame, bags: Bags) -> DataFrame:
    """What each text can share with others: ``id, weight, common, parts, own``.

    ``weight`` is that of all its shingles and ``common`` that of those which also stand
    in another text, split by hash into ``parts``; ``own`` is the share of the rest. Texts
    with nothing in common with any other are left out.
    """

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in in_chunks(batch):
                found, _, ranges = bags(data, offsets)
                row = np.repeat(np.arange(part.num_rows), np.diff(ranges))
                yield pa.RecordBatch.from_pydict(
                    {"shingle": pa.array(found.view(np.int64)), "id": part.column("id").take(pa.array(row))}
                )

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in in_chunks(batch):
                found, weights, ranges = bags(data, offsets)
                lone = part.column("lone")
                parts = np.zeros((part.num_rows, PARTS))
                total = np.zeros(part.num_rows)
                for i, (start, stop) in enumerate(zip(ranges[:-1], ranges[1:], strict=True)):
                    here, weight = found[start:stop], weights[start:stop]
                    total[i] = weight.sum()
                    if lone[i].is_valid:
                        alone = lone[i].values.to_numpy().view(np.uint64)
                        weight = weight * ~np.isin(here, alone, assume_unique=True)
                    parts[i] = np.bincount((here % np.uint64(PARTS)).astype(np.int64), weight, PARTS)
                common = parts.sum(axis=1)
                rows = pa.RecordBatch.from_pydict(
                    {
                        "id": part.column("id"),
                        "weight": pa.array(total),
                        "common": pa.array(common),
                        "parts": pa.array(list(parts.astype(np.float32)), pa.list_(pa.float32())),
                        "own": pa.array(1 - common / np.maximum(total, 1e-9)),
                    }
                )
                yield rows.filter(pa.array(common > 0))

    lone = (
        texts.mapInArrow(list_shingles, "shingle bigint, id bigint")
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("n"))
        .where("n = 1")
        .groupBy("id")
        .agg(F.collect_list("shingle").alias("lone"))
    )
    schema = "id bigint, weight double, common double, parts array<float>, own double"
    return texts.join(lone, "id", "left").select("id", "text", "lone").mapInArrow(outline, schema)


def _possible_pairs(members: DataFrame, leaders: int, everyone: bool, min_similarity: float) -> DataFrame:
    """Pairs of a leader and a bucket mate of another class that can be similar.

    Two texts share no more than the sum of the lesser of each of their parts, and that
    limits their similarity.
    """
    first = members
    if not everyone:
        place = F.row_number().over(Window.partitionBy("bucket").orderBy("own", "id"))
        first = members.withColumn("place", place).where(F.col("place") <= leaders)
    first = first.select("bucket", *[F.col(c).alias(f"leader_{c}") for c in ("id", "root", "weight", "common", "parts")])
    # A little less than needed, as parts are kept in single precision.
    needed = (F.col("weight") + F.col("leader_weight")) * (0.9999 * min_similarity / (1 + min_similarity))
    lesser = F.zip_with("parts", "leader_parts", lambda x, y: F.least(x, y).cast("double"))
    in_order = F.col("id") < F.col("leader_id")
    return (
        members.join(first, "bucket")
        .where("root <> leader_root")
        .where(F.least("common", "leader_common") >= needed)
        .where(F.aggregate(lesser, F.lit(0.0), lambda total, x: total + x) >= needed)
        .select(
            F.least("id", "leader_id").alias("a"),
            F.greatest("id", "leader_id").alias("b"),
            F.when(in_order, F.col("root")).otherwise(F.col("leader_root")).alias("a_root"),
            F.when(in_order, F.col("leader_root")).otherwise(F.col("root")).alias("b_root"),
        )
        .distinct()
    )


def _verified(pairs: DataFrame, texts: DataFrame, similar: Callable) -> DataFrame:
    """Links (``a``, ``b``) between the classes of the pairs whose texts are similar."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = similar(batch.column("a_text"), batch.column("b_text"))
            roots = batch.select(["a_root", "b_root"]).rename_columns(["a", "b"])
            yield roots.filter(pa.array(keep, pa.bool_()))

    a, b = (texts.select(F.col("id").alias(c), F.col("text").alias(f"{c}_text")) for c in "ab")
    both = pairs.join(b, "b").join(a, "a").select("a_root", "b_root", "a_text", "b_text")
    return both.mapInArrow(check, "a bigint, b bigint")
