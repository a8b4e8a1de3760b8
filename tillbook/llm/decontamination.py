"""Find benchmark passages in training documents by greedy string tiling.

Every document is compared with the benchmark items that share a five-word seed
with it. The longest common runs of words are marked first, each word once, so
a passage is recognised even when its parts come in another order. The share of
an item's words that are covered decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.words import hash_words, in_chunks, mix, shingles, text_buffers

SEED_WORDS = 5
MIN_COVERAGE = 0.5
#: Benchmark text that is sent to the executors at a time.
BLOCK_BYTES = 32 << 20


@dataclass
class BenchmarkBlock:
    """Items with their word hashes, and all their seeds in sorted order."""

    keys: list
    words: list[np.ndarray]
    seeds: np.ndarray
    owners: np.ndarray


def _block(rows: list, seed_words: int) -> BenchmarkBlock:
    found = hash_words(*text_buffers(pa.array([r["text"] for r in rows], pa.string())))
    items = [found.hashes[i:j] for i, j in zip(found.rows[:-1], found.rows[1:], strict=True)]
    seeds, ranges = shingles(found, seed_words)
    owners = np.repeat(np.arange(len(items)), np.diff(ranges))
    long_enough = np.array([len(w) >= seed_words for w in items], dtype=bool)[owners]
    seeds, owners = seeds[long_enough], owners[long_enough]
    order = np.argsort(seeds, kind="stable")
    return BenchmarkBlock([r["key"] for r in rows], items, seeds[order], owners[order])


def _blocks(benchmark: DataFrame, seed_words: int, block_bytes: int) -> Iterator[BenchmarkBlock]:
    """The whole benchmark in blocks of bounded size, read partition by partition."""
    rows, size = [], 0
    for row in benchmark.toLocalIterator():
        rows.append(row)
        size += len(row["text"])
        if size >= block_bytes:
            yield _block(rows, seed_words)
            rows, size = [], 0
    if rows:
        yield _block(rows, seed_words)


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``length`` words."""
    total = np.zeros(len(words) - length + 1, dtype=np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(total)]
    return mix(total)


def tiled_words(text: np.ndarray, item: np.ndarray, min_run: int) -> int:
    """How many of ``item``'s words greedy string tiling covers with runs of ``text``.

    The longest common run of unmarked words is marked in both, again and again,
    until none of ``min_run`` words is left.
    """
    text_free, item_free = np.ones(len(text), bool), np.ones(len(item), bool)
    if min(len(text), len(item)) < min_run:
        return 0
    in_text, in_item = _run_hashes(text, min_run), _run_hashes(item, min_run)
    places: dict[int, list[int]] = {}
    for j in np.flatnonzero(np.isin(in_text, in_item)):
        places.setdefault(int(in_text[j]), []).append(int(j))
    covered = 0
    while True:
        best: tuple[int, int, int] = (0, 0, 0)
        for i, seed in enumerate(in_item.tolist()):
            if len(item) - i <= best[0]:
                break
            for j in places.get(seed, ()):
                room = min(len(item) - i, len(text) - j)
                if room <= best[0]:
                    continue
                same = (
                    (item[i : i + room] == text[j : j + room])
                    & item_free[i : i + room]
                    & text_free[j : j + room]
                )
                run = room if same.all() else int(same.argmin())
                if run > best[0]:
                    best = (run, i, j)
        run, i, j = best
        if run < min_run:
            return covered
        item_free[i : i + run] = False
        text_free[j : j + run] = False
        covered += run


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    min_coverage: float = MIN_COVERAGE,
    seed_words: int = SEED_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``key_col``, ``item_col`` and ``coverage`` of each benchmark item found in a document.

    An item counts as found when runs of at least ``seed_words`` words that it
    shares with the document cover ``min_coverage`` of it. Shorter items can't be
    told from ordinary phrases and are never found. Each block of the benchmark
    is compared with all documents in one pass without a shuffle. Null and empty
    texts on either side match nothing; repeated documents are reported each, and
    items with equal text each.
    """
    spark: SparkSession = docs.sparkSession
    texts = docs.select(F.col(f"`{key_col}`").alias("key"), F.col(f"`{text_col}`").alias("text"))
    items = benchmark.select(
        F.col(f"`{item_col}`").alias("key"), F.col("`text`").alias("text")
    ).where(F.col("text").isNotNull())
    key, item_key = (x.schema["key"].dataType for x in (texts, items))
    schema = f"key {key.simpleString()}, item {item_key.simpleString()}, coverage double"
    found = [spark.createDataFrame([], schema)]
    for block in _blocks(items, seed_words, block_bytes):
        sent = spark.sparkContext.broadcast(block)

        def compare(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, data, offsets in in_chunks(batch):
                    hits = list(_compare_chunk(data, offsets, sent.value, seed_words))
                    hits = [h for h in hits if h[2] >= min_coverage]
                    if hits:
                        at, item, coverage = zip(*hits, strict=True)
                        yield pa.RecordBatch.from_pydict(
                            {
                                "key": rows.column("key").take(pa.array(at)),
                                "item": pa.array([sent.value.keys[i] for i in item]),
                                "coverage": pa.array(coverage, pa.float64()),
                            }
                        )

        found.append(texts.mapInArrow(compare, schema))
    return reduce(DataFrame.unionAll, found).withColumnsRenamed({"key": key_col, "item": item_col})


def _compare_chunk(
    data: np.ndarray, offsets: np.ndarray, block: BenchmarkBlock, seed_words: int
) -> Iterator[tuple[int, int, float]]:
    words = hash_words(data, offsets)
    seeds, ranges = shingles(words, seed_words)
    low = np.searchsorted(block.seeds, seeds, side="left")
    at = np.flatnonzero(low < len(block.seeds))
    at = at[block.seeds[low[at]] == seeds[at]]
    row = np.searchsorted(ranges, at, side="right") - 1
    high = np.searchsorted(block.seeds, seeds[at], side="right")
    owners = {
        (int(r), int(o))
        for r, i, j in zip(row, low[at], high, strict=True)
        for o in np.unique(block.owners[i:j])
    }
    for r, o in sorted(owners):
        text = words.hashes[words.rows[r] : words.rows[r + 1]]
        yield r, o, tiled_words(text, block.words[o], seed_words) / len(block.words[o])
