"""Remove every long byte string that already occurred earlier in the corpus.

Two equal strings of ``MATCH_BYTES`` contain the same anchor: the run of
``ANCHOR_BYTES`` with the smallest hash in them. Only text around anchors that
occur more than once can repeat. It is dealt out by anchor into shards, so equal
strings always meet in one shard, where a suffix array orders them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.linking import only_repeated
from tillbook.llm.storage import stored
from tillbook.llm.words import in_chunks, mix

MATCH_BYTES = 100
ANCHOR_BYTES = 24
#: The suffix array of a shard takes about a hundred times its size in memory.
SHARD_BYTES = 1 << 20
#: Text that a task holds while it looks for equal runs.
HELD_BYTES = 16 << 20
#: Row numbers that are sent to every executor, 16 MB; more are joined by shuffle.
BROADCAST_ROWS = 1_000_000

FIRST_KEY = -(1 << 63)
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last start of each run of strings with one anchor.

    Every ``MATCH_BYTES`` string of ``data`` starts in exactly one of the runs.
    """
    n = len(data) - MATCH_BYTES + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    values, length = _BYTES[data], 1
    total, factor = values, _BASE
    # Hashes of 2, 4 and 8 bytes, then of three eights.
    while length < 8:
        total = total[:-length] * np.uint64(factor) + total[length:]
        factor, length = factor * factor % (1 << 64), 2 * length
    step = np.uint64(factor)
    total = (total[:-16] * step + total[8:-8]) * step + total[16:]
    hashes = mix(total)
    bits = int(len(hashes)).bit_length()
    low = np.uint64((1 << bits) - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width, have = MATCH_BYTES - ANCHOR_BYTES + 1, 1
    while have < width:
        shift = min(have, width - have)
        least = np.minimum(least[:-shift], least[shift:])
        have += shift
    at = (least & low).astype(np.int64)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return hashes[at[first]].view(np.int64), first, np.append(first[1:], n) - 1


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Place of every suffix among all suffixes, ordered by ``length`` bytes.

    Larsson-Sadakane refinement: suffixes are sorted by eight bytes and then by
    twice as many each time, from the ranks of their halves. Only suffixes that
    still share their rank are sorted again.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = padded[: len(data)]
    for i in range(1, 8):
        key = (key << np.uint64(8)) | padded[i : i + len(data)]
    rank = np.zeros(len(data), dtype=np.int64)
    open_ = np.arange(len(data))
    known = 8
    while True:
        order = open_[np.argsort(key, kind="stable")]
        ordered = np.sort(key)
        new = np.append(True, ordered[1:] != ordered[:-1])
        begins = np.flatnonzero(new)
        size = np.diff(np.append(begins, len(order)))
        group = np.repeat(begins, size)
        if known == 8:
            rank[order] = group
        else:  # a group of equal ranks keeps its place, its parts follow one another
            old = rank[order]
            outer = np.flatnonzero(np.append(True, old[1:] != old[:-1]))
            start = np.repeat(outer, np.diff(np.append(outer, len(order))))
            rank[order] = old + group - start
        if known >= length:
            return rank
        open_ = order[np.repeat(size > 1, size)]
        if len(open_) == 0:
            return rank
        after = open_ + known
        half = np.where(after < len(data), rank[np.minimum(after, len(data) - 1)] + 1, 0)
        key = (rank[open_].astype(np.uint64) << np.uint64(32)) | half.astype(np.uint64)
        known *= 2


def repeated_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether the string at each start equals one at an earlier start.

    Two suffixes have ``MATCH_BYTES`` in common if their first 64 bytes rank alike,
    and so do the 64 bytes that end the string.
    """
    rank = suffix_ranks(data, 64).astype(np.uint64)
    key = (rank[starts] << np.uint64(32)) | rank[starts + MATCH_BYTES - 64]
    order = np.argsort(key, kind="stable")
    again = np.append(False, key[order][1:] == key[order][:-1])
    out = np.empty(len(starts), dtype=bool)
    out[order] = again
    return out


_RUN = "anchor bigint, key bigint, row bigint, first int, last int, context binary"


def _batch(rows: list[tuple], names: list[str], types: list) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names
    )


_RUN_NAMES = ["anchor", "key", "row", "first", "last", "context"]
_RUN_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in in_chunks(batch):
            found = [anchors(data[i:j]) for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
            rows = np.repeat(part.column("row").to_numpy(), [len(a) for a, _, _ in found])
            hashes, first, last = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (hashes, rows, (first << 32) | last)],
                ["anchor", "row", "run"],
            )


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each repeated run; equal texts in up to ``HELD_BYTES`` only once.

    A run whose whole text has an earlier copy is passed on without text.
    """
    earliest: dict[bytes, tuple] = {}
    held = 0

    def with_text() -> Iterator[pa.RecordBatch]:
        rows = [(*run, context) for context, run in earliest.items()]
        for i in range(0, len(rows), 10_000):
            yield _batch(rows[i : i + 10_000], _RUN_NAMES, _RUN_TYPES)

    for batch in batches:
        known = []
        for row in range(batch.num_rows):
            text = (batch.column("text")[row].as_py() or "").encode()
            key, number = batch.column("key")[row].as_py(), batch.column("row")[row].as_py()
            key = FIRST_KEY if key is None else key
            for item in batch.column("runs")[row].as_py():
                first, last = item["run"] >> 32, item["run"] & 0xFFFFFFFF
                context = text[first : last + MATCH_BYTES]
                run = (item["anchor"], key, number, first, last)
                other = earliest.get(context)
                held += len(context) if other is None else 0
                if other is None or run[1:] < other[1:]:
                    earliest[context], run = run, other
                if run is not None:
                    known.append((*run, None))
        yield _batch(known, _RUN_NAMES, _RUN_TYPES)
        if held > HELD_BYTES:
            yield from with_text()
            earliest.clear()
            held = 0
    yield from with_text()


def _judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last start of all repeated strings, from input sorted by anchor."""
    held: list[tuple] = []
    size = 0
    for batch in batches:
        passed = []
        for run in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if run[5] is None:
                passed.append((run[2], run[3], run[4]))
                continue
            if size > SHARD_BYTES and held[-1][0] != run[0]:
                yield _judged(held)
                held, size = [], 0
            held.append(run)
            size += len(run[5])
        yield _batch(passed, ["row", "first", "last"], _RUN_TYPES[2:5])
    if held:
        yield _judged(held)


def _judged(runs: list[tuple]) -> pa.RecordBatch:
    runs = sorted(runs, key=lambda r: r[1:4])
    data = np.frombuffer(b"".join(r[5] for r in runs), dtype=np.uint8)
    begin = np.cumsum([0, *(len(r[5]) for r in runs)])[:-1]
    counts = np.array([r[4] - r[3] + 1 for r in runs])
    which = np.repeat(np.arange(len(runs)), counts)
    inside = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    again = np.flatnonzero(repeated_starts(data, begin[which] + inside))
    if len(again) == 0:
        return _batch([], ["row", "first", "last"], _RUN_TYPES[2:5])
    cut = np.append(True, (np.diff(again) > 1) | (np.diff(which[again]) > 0))
    left, right = again[cut], again[np.append(cut[1:], True)]
    offset = np.array([r[3] for r in runs])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.array([r[2] for r in runs])[which[left]]),
            pa.array((offset[which[left]] + inside[left]).astype(np.int32)),
            pa.array((offset[which[right]] + inside[right]).astype(np.int32)),
        ],
        ["row", "first", "last"],
    )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, is_copy, spans in zip(
            *(batch.column(c).to_pylist() for c in ("text", "is_copy", "spans")), strict=True
        ):
            data = (text or "").encode()
            if is_copy and len(data) >= MATCH_BYTES:
                spans = [{"first": 0, "last": len(data) - MATCH_BYTES}]
            kept, end, removed, n_spans = [], 0, 0, 0
            for span in sorted(spans or [], key=lambda s: s["first"]):
                stop = span["last"] + MATCH_BYTES
                if span["first"] > end or not n_spans:
                    kept.append(data[end : span["first"]])
                    n_spans += 1
                    end = span["first"]
                removed += max(stop - end, 0)
                end = max(end, stop)
            rows.append((len(data), removed, n_spans, b"".join([*kept, data[end:]])))
        names = ["n_bytes", "n_removed", "n_spans", "kept"]
        made = _batch(rows, names, [pa.int64()] * 3 + [pa.binary()])
        yield pa.RecordBatch.from_arrays([batch.column("key"), *made.columns], ["key", *names])


def remove_repeated_strings(
    docs: DataFrame, key_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's bytes without those in a string that also starts earlier.

    Strings have ``MATCH_BYTES`` bytes of UTF-8 and lie within one document.
    Earlier means in a document with a smaller key, or further ahead in the same
    one; rows with equal keys count in the order of the scan, null keys first.
    ``kept`` can begin or end within a character. ``n_spans`` counts the gapless
    runs removed. Null and empty texts lose nothing; other columns are left out.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(f"`{key_col}`").cast("long").alias("key"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
    )
    # Copies of whole texts are settled by digest; only first copies are searched.
    digests = stored(rows.select("row", "key", F.md5("text").alias("digest")), "text-digests")
    order = F.struct("key", "row")
    first = digests.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("n"))
    copies = stored(
        digests.join(first.where("n > 1"), "digest").where(order > F.col("first")).select("row"),
        "text-copies",
    )
    if copies.count() <= BROADCAST_ROWS:
        copies = F.broadcast(copies)
    marked = rows.join(copies.withColumn("is_copy", F.lit(True)), "row", "left")
    # The texts are dealt out by row once; both joins below read the same exchange.
    dealt = marked.repartition("row")

    runs = (
        marked.where("is_copy is null")
        .select("row", "text")
        .mapInArrow(_find_anchors, "anchor bigint, row bigint, run bigint")
        .transform(only_repeated, "anchor")
        .groupBy("row")
        .agg(F.collect_list(F.struct("anchor", "run")).alias("runs"))
    )
    spans = (
        dealt.join(runs, "row")
        .mapInArrow(_cut_contexts, _RUN)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_judge_runs, "row bigint, first int, last int")
        .groupBy("row")
        .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )
    key = "key bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return (
        dealt.join(spans, "row", "left")
        .select("key", "text", "is_copy", "spans")
        .mapInArrow(_remove, key)
        .withColumnRenamed("key", key_col)
    )

