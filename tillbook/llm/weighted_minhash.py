"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

A document is a bag of five-word shingles, each weighted by its count and its
rarity. Improved consistent weighted sampling draws a signature in which two
documents agree with a probability equal to their weighted Jaccard similarity.
Bands of the signature give candidates; the similarity itself decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.linking import Bags, link_similar, only_repeated
from tillbook.llm.storage import stored
from tillbook.llm.words import distinct_shingles as _bags
from tillbook.llm.words import in_chunks, mix

MIN_SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 10, 4
#: Enough to find the groups of copies that would make their own text look common.
COUNTING_BANDS = 4

#: So many pairs of texts are compared at once, to keep their shingles small in memory.
PAIRS_AT_ONCE = 256

#: From distinct shingles to their inverse document frequencies.
Rarity = Callable[[np.ndarray], np.ndarray]
#: A weighted shingle, as the bags of texts are stored.
WEIGHTED = np.dtype([("shingle", "<u8"), ("weight", "<f8")])


def inverse_frequency(n: np.ndarray, n_docs: int) -> np.ndarray:
    """From 1 for a shingle in all documents up to the weight of one in a single document."""
    return np.log((1 + n_docs) / (1 + n)) + 1


@dataclass
class ShingleRarity:
    """Exact document frequencies: ``shingle, n`` of those in several of ``n_docs`` documents.

    Called with a few shingles, it looks up their inverse document frequencies.
    """

    frequencies: DataFrame
    n_docs: int

    def __call__(self, found: np.ndarray) -> np.ndarray:
        asked = F.col("shingle").isin(found.view(np.int64).tolist())
        n = {r.shingle: r.n for r in self.frequencies.where(asked).collect()}
        return inverse_frequency(np.array([n.get(i, 1) for i in found.view(np.int64).tolist()]), self.n_docs)


def recurring_shingles(texts: DataFrame, min_similarity: float = 0.0) -> DataFrame:
    """``shingle, row_id, enough`` for the shingles that stand in several of the ``texts``.

    ``texts`` has ``row_id``, ``id`` and ``text``; rows that repeat an ``id`` within a task
    are left out. A text with fewer than ``enough`` recurring shingles is similar to no other:
    the rest weigh too much, however common the recurring ones are.
    """

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            new = [i not in seen and not seen.add(i) for i in batch.column("id").to_pylist()]
            for part, data, offsets in in_chunks(batch.filter(pa.array(new, pa.bool_()))):
                found, counts, ranges = _bags(data, offsets)
                n = np.diff(ranges)
                total = np.diff(np.concatenate([[0], np.cumsum(counts)])[ranges])
                enough = np.ceil(n - (1 - min_similarity) * total - 1e-6).astype(np.int64)
                row = np.repeat(np.arange(part.num_rows), n)
                yield pa.RecordBatch.from_pydict(
                    {
                        "shingle": pa.array(found.view(np.int64)),
                        "row_id": part.column("row_id").take(pa.array(row)),
                        "enough": pa.array(enough[row]),
                    }
                )

    listed = texts.select("row_id", "id", "text").mapInArrow(
        list_shingles, "shingle bigint, row_id bigint, enough bigint"
    )
    return only_repeated(listed, "shingle")


def shingle_rarity(docs: DataFrame, recurring: DataFrame | None = None) -> ShingleRarity:
    """Count in how many of ``docs`` each shingle stands.

    ``recurring`` can give the shingles that stand in several of them, one row for each
    document, if they are known already; ``docs`` are then only counted.
    """
    if recurring is None:
        row = F.monotonically_increasing_id()
        recurring = recurring_shingles(docs.select(row.alias("row_id"), row.alias("id"), "text"))
    counted = recurring.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    return ShingleRarity(stored(counted, "document-frequencies"), docs.count())


def _weights(found: np.ndarray, counts: np.ndarray, rarity: Rarity | None) -> np.ndarray:
    return counts.astype(float) if rarity is None else counts * rarity(found)


def _counted(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of texts, weighted by their counts alone."""
    found, counts, ranges = _bags(data, offsets)
    return found, _weights(found, counts, None), ranges


def _unpacked(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The weighted shingles that :func:`_weighted` stored."""
    bag = np.ascontiguousarray(data).view(WEIGHTED)
    return bag["shingle"].copy(), bag["weight"].copy(), offsets // WEIGHTED.itemsize


def _weighted(texts: DataFrame, recurring: DataFrame, rarity: ShingleRarity) -> DataFrame:
    """``id`` and, as ``text``, the shingles of each text weighted by count and rarity."""
    n_docs = rarity.n_docs

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in in_chunks(batch):
                found, counts, ranges = _bags(data, offsets)
                bags = []
                for known, i, j in zip(part.column("known"), ranges[:-1], ranges[1:], strict=True):

                    def rarity_here(shingles: np.ndarray, known: pa.Scalar = known) -> np.ndarray:
                        n = np.ones(len(shingles))
                        if known.is_valid:
                            names, frequency = (known.values.field(k).to_numpy() for k in ("shingle", "n"))
                            n[np.searchsorted(shingles, names.view(np.uint64))] = frequency
                        return inverse_frequency(n, n_docs)

                    bag = np.empty(j - i, WEIGHTED)
                    bag["shingle"] = found[i:j]
                    bag["weight"] = _weights(found[i:j], counts[i:j], rarity_here)
                    bags.append(bag.tobytes())
                yield pa.RecordBatch.from_pydict({"id": part.column("id"), "text": pa.array(bags, pa.binary())})

    known = (
        recurring.join(texts.select("row_id"), "row_id")
        .join(rarity.frequencies, "shingle")
        .groupBy("row_id")
        .agg(F.collect_list(F.struct("shingle", "n")).alias("known"))
    )
    return texts.join(known, "row_id", "left").select("id", "text", "known").mapInArrow(
        weigh, "id bigint, text binary"
    )


def _gamma_quantiles(n: int) -> np.ndarray:
    """The middles of ``n`` equally likely ranges of a gamma variable of shape 2."""
    x = np.geomspace(1e-4, 40.0, 1 << 18)
    return np.interp((np.arange(n) + 0.5) / n, 1 - (1 + x) * np.exp(-x), x)


_GAMMA = _gamma_quantiles(1 << 16)
_LOG_GAMMA = np.log(_GAMMA)


def signatures(found: np.ndarray, weights: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Improved consistent weighted samples: one row per text, ``size`` columns.

    Texts without shingles must be left out of ``rows`` beforehand.
    """
    log_weight = np.log(weights)
    out = np.empty((len(rows) - 1, size), dtype=np.uint64)
    counts = np.diff(rows)
    for k in range(size):
        # One hash gives all three variables: 16 bits for r, 16 for c and 32 for beta.
        bits = mix(found ^ np.uint64((2 * k + 1) * 0x632BE59BD9B4E019 % (1 << 64)))
        r = _GAMMA[bits.view(np.int64) & 0xFFFF]
        log_c = _LOG_GAMMA[(bits.view(np.int64) >> 16) & 0xFFFF]
        beta = (bits >> np.uint64(32)) * 2.0**-32
        t = np.floor(log_weight / r + beta)
        rank = log_c - r * (t - beta + 1.0)
        least = np.minimum.reduceat(rank, rows[:-1])
        at = np.flatnonzero(rank == np.repeat(least, counts))
        at = at[np.searchsorted(at, rows[:-1])]
        out[:, k] = mix(found[at] + t[at].astype(np.int64).view(np.uint64))
    return out


def weighted_jaccard(a: pa.Array, b: pa.Array, bags: Bags | None = None) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts, by plain counts without ``bags``."""
    steps = range(0, len(a), PAIRS_AT_ONCE)
    parts = [_similarities(a[i : i + PAIRS_AT_ONCE], b[i : i + PAIRS_AT_ONCE], bags or _counted) for i in steps]
    return np.concatenate([np.zeros(0), *parts])


def _similarities(a: pa.Array, b: pa.Array, read: Bags) -> np.ndarray:
    bags = []
    for texts in (a, b):
        bag = []
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        for _, data, offsets in in_chunks(batch):
            found, weights, rows = read(data, offsets)
            bag += [(found[i:j], weights[i:j]) for i, j in zip(rows[:-1], rows[1:], strict=True)]
        bags.append(bag)
    out = np.zeros(len(a))
    for i, ((x, wx), (y, wy)) in enumerate(zip(*bags, strict=True)):
        _, at_x, at_y = np.intersect1d(x, y, assume_unique=True, return_indices=True)
        shared = np.minimum(wx[at_x], wy[at_y]).sum()
        total = wx.sum() + wy.sum() - shared
        out[i] = shared / total if total else 0.0
    return out


def _linked(texts: DataFrame, bags: Bags, min_similarity: float, n_bands: int = BANDS) -> DataFrame:
    """Classes (``id``, ``root``) of the texts that have similar others."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids = batch.column("id").to_pylist()
            first = [i not in seen and not seen.add(i) for i in ids]  # copies share their buckets
            for part, data, offsets in in_chunks(batch.filter(pa.array(first, pa.bool_()))):
                found, weights, ranges = bags(data, offsets)
                some = np.flatnonzero(np.diff(ranges))
                if len(some) == 0:
                    continue
                ranges = np.append(ranges[some], len(found))
                drawn = signatures(found, weights, ranges, n_bands * BAND_SAMPLES)
                bands = drawn.reshape(len(some), n_bands, BAND_SAMPLES)
                total = np.broadcast_to(np.arange(n_bands, dtype=np.uint64), bands.shape[:2])
                for k in range(BAND_SAMPLES):
                    total = mix(total * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": pa.array(total.reshape(-1).view(np.int64)),
                        "id": part.column("id").take(pa.array(np.repeat(some, n_bands))),
                    }
                )

    return link_similar(
        texts.select("id", "text").mapInArrow(sample, "bucket bigint, id bigint"),
        texts.select("id", "text"),
        lambda a, b: weighted_jaccard(a, b, bags) >= min_similarity,
        bags,
        min_similarity,
    )


def near_duplicates(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """``row_id``, ``key_col``, ``class_id`` and ``root`` for every row of ``docs``.

    Two documents belong to one class if their texts are equal, or if they are
    joined by a chain of texts whose weighted Jaccard similarity is at least
    ``min_similarity``. ``class_id`` is the smallest key of the class, null if it
    has none; ``root`` tells classes apart even then. Null texts count as empty; empty texts are equal to each other and
    similar to no other. ``row_id`` is the row's place in the scan of ``docs``
    (``monotonically_increasing_id``), by which repeated keys can be told apart.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col(f"`{key_col}`").alias("key"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
    )
    texts = rows.select("row_id", F.xxhash64("text").alias("id"), "text")
    # Most texts have too much of their own to be similar to any other.
    recurring = stored(recurring_shingles(texts, min_similarity), "recurring-shingles")
    enough = (
        recurring.groupBy("row_id")
        .agg(F.count("*").alias("n"), F.first("enough").alias("enough"))
        .where("n >= enough")
    )
    texts = stored(texts.join(enough.select("row_id"), "row_id"), "texts-to-compare")

    def members_of(classes: DataFrame) -> DataFrame:
        return stored(
            rows.select("row_id", "key", F.xxhash64("text").alias("id"))
            .join(classes, "id", "left")
            .select("row_id", "key", F.coalesce("root", "id").alias("root")),
            "class-members",
        )

    # A large group of copies would make its own text common, and so its edits heavy.
    # Rarity is therefore counted over one document of each class of plain similarity.
    members = members_of(_linked(texts, _counted, min_similarity, COUNTING_BANDS))
    first = members.groupBy("root").agg(F.min("row_id").alias("first"), F.count("*").alias("n"))
    copies = stored(
        members.join(first.where("n > 1"), "root").where("row_id <> first").select("row_id"),
        "copied-rows",
    )
    rarity = shingle_rarity(
        rows.select("row_id").join(copies, "row_id", "left_anti"),
        recurring.join(copies, "row_id", "left_anti"),
    )
    weighted = stored(_weighted(texts, recurring, rarity), "weighted-texts")
    members = members_of(_linked(weighted, _unpacked, min_similarity))
    smallest = members.groupBy("root").agg(F.min("key").alias("class_id"))
    return members.join(smallest, "root").select(
        "row_id", F.col("key").alias(key_col), "class_id", "root"
    )
