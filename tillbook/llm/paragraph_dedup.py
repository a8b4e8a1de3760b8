"""Remove passages that repeat, exactly or nearly, by paragraph MinHash.

Texts are cut into paragraphs of a few sentences. A new paragraph begins at each
line, and at sentences whose opening words have a smaller hash than their
neighbours', so a passage is cut at the same places wherever it is quoted. Bands
of MinHash values bring similar paragraphs together, their exact Jaccard
similarity decides, and of each class only the first occurrence stays.

A passage inside a line may hold no whole paragraph. So the words on both sides
of each sentence's beginning are compared as well, as exact excerpts of fixed
length, of which every repeated passage of over 50 words holds at least one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.linking import link_similar, only_repeated
from tillbook.llm.storage import stored
from tillbook.llm.words import Words, distinct_shingles, hash_words, in_chunks, mix, shingles, text_buffers

MIN_SIMILARITY = 0.8
MIN_PASSAGE_WORDS = 20
#: A pair with similarity 0.8 shares a band with a probability above 0.98.
BANDS, BAND_VALUES = 6, 3
#: Any run of 31 words holds a place where excerpts of 20 words begin and end, so any
#: run of 51 words holds a whole excerpt.
EXCERPT_WORDS, MAX_GAP = 20, 31

_STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?"])
_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, BANDS * BAND_VALUES, dtype=np.uint64)


def _openings(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Which words begin a line, and which follow the end of a sentence or begin a text."""
    n = len(words.hashes)
    new_text = np.zeros(n + 1, dtype=bool)
    new_text[words.rows] = True
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    new_line, sentence = new_text[:n].copy(), new_text[:n].copy()
    new_line[1:] |= breaks[words.starts[1:]] > breaks[words.ends[:-1]]
    sentence[1:] |= _STOPS[words.data[words.ends[:-1] - 1]]
    return new_line, sentence


def excerpts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the excerpts before and after each place of reference.

    Such places are the beginnings of lines and sentences and, in longer sentences,
    the word with the least hash of each ``MAX_GAP`` in a row. Whether a word is
    one depends on no word outside such a run.
    """
    n = len(words.hashes)
    if n < EXCERPT_WORDS:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    new_line, sentence = _openings(words)
    place = np.append(new_line | sentence, True)
    number = np.cumsum(sentence)
    inside = np.flatnonzero(number[: n - MAX_GAP + 1] == number[MAX_GAP - 1 :]) if n >= MAX_GAP else []
    if len(inside):
        runs = np.lib.stride_tricks.sliding_window_view(words.hashes, MAX_GAP)
        place[inside + runs[inside].argmin(axis=1)] = True
    at = np.flatnonzero(place)
    begin = np.unique(np.concatenate([at, at - EXCERPT_WORDS]))
    begin = begin[(begin >= 0) & (begin <= n - EXCERPT_WORDS)]
    text = np.searchsorted(words.rows, begin, side="right")
    begin = begin[begin + EXCERPT_WORDS <= words.rows[text]]
    total = np.zeros(len(begin), dtype=np.uint64)
    for i in range(EXCERPT_WORDS):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words.hashes[begin + i]
    return begin, mix(total).view(np.int64)


def paragraph_starts(words: Words) -> np.ndarray:
    """Indices of the words that begin a paragraph, in order."""
    if len(words.hashes) == 0:
        return np.zeros(0, dtype=np.int64)
    new_line, sentence = _openings(words)
    at = np.flatnonzero(new_line | sentence)
    second = np.append(words.hashes, np.uint64(0))[at + 1]
    rank = mix(words.hashes[at] + second * np.uint64(3))
    padded = np.concatenate([rank[-1:], rank, rank[:1]])
    smallest = (rank <= padded[:-2]) & (rank <= padded[2:])
    return at[smallest | new_line[at]]


def _signatures(found: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One bucket per band for each paragraph, from the least hashes of its shingles."""
    buckets = np.empty((len(rows) - 1, BANDS), dtype=np.uint64)
    for band in range(BANDS):
        total = np.full(len(rows) - 1, band, dtype=np.uint64)
        for seed in _SEEDS[band * BAND_VALUES : (band + 1) * BAND_VALUES]:
            values = (found ^ seed) * np.uint64(0x9E3779B97F4A7C15)
            values ^= values >> np.uint64(32)
            total = mix(total + np.minimum.reduceat(values, rows[:-1]))
        buckets[:, band] = total
    return buckets


def _unweighted(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, all of weight 1."""
    found, counts, ranges = distinct_shingles(data, offsets)
    return found, np.ones(len(counts)), ranges


def jaccard(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Jaccard similarity of the five-word shingles of each pair of texts."""
    sets = []
    for texts in (a, b):
        found, rows = shingles(hash_words(*text_buffers(texts)))
        sets.append([np.unique(found[i:j]) for i, j in zip(rows[:-1], rows[1:], strict=True)])
    out = np.zeros(len(a))
    for i, (x, y) in enumerate(zip(*sets, strict=True)):
        shared = len(np.intersect1d(x, y, assume_unique=True))
        out[i] = shared / max(len(x) + len(y) - shared, 1)
    return out


def repeated_passages(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    min_similarity: float = MIN_SIMILARITY,
    min_words: int = MIN_PASSAGE_WORDS,
) -> DataFrame:
    """Every passage that repeats an earlier one, as ``start`` and ``end`` in its document.

    Places are code points, end exclusive. A passage is a run of paragraphs and
    excerpts that all have an earlier copy, with at least ``min_words`` words
    together; shorter phrases stay. Earlier means a smaller key, or an earlier place in the document;
    null keys come first. ``class_id`` is the key of the document with the first
    copy of the passage's beginning. Null and empty texts have no passages; repeated rows
    repeat all of theirs. Other columns are left out.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(f"`{key_col}`").alias("key"),
        F.col(f"`{text_col}`").alias("text"),
    )

    def places_of(part, offsets, words: Words, first, stop, ids) -> pa.RecordBatch:
        row = np.searchsorted(words.rows, first, side="right") - 1
        points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        base = points[offsets[row]]
        return pa.RecordBatch.from_pydict(
            {
                "row": part.column("row").take(pa.array(row)),
                "key": part.column("key").take(pa.array(row)),
                "id": pa.array(ids),
                "start": pa.array((points[words.starts[first]] - base).astype(np.int32)),
                "end": pa.array((points[words.ends[stop - 1]] - base).astype(np.int32)),
                "word": pa.array((first - words.rows[row]).astype(np.int32)),
                "words": pa.array((stop - first).astype(np.int32)),
            }
        )

    def cut_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in in_chunks(batch):
                words = hash_words(data, offsets)
                first, ids = excerpts(words)
                if len(first):
                    yield places_of(part, offsets, words, first, first + EXCERPT_WORDS, ids)

    def cut(batches: Iterator[pa.RecordBatch], what: str) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part, data, offsets in in_chunks(batch):
                words = hash_words(data, offsets)
                starts = paragraph_starts(words)
                if len(starts) == 0:
                    continue
                bounds = np.append(starts, len(words.hashes))
                paragraph = Words(data, words.hashes, bounds, words.starts, words.ends)
                found, ranges = shingles(paragraph)
                text_hash = np.add.reduceat(
                    mix(words.hashes + np.arange(len(words.hashes), dtype=np.uint64)
                        - np.repeat(starts, np.diff(bounds)).astype(np.uint64)),
                    starts,
                ).view(np.int64)
                begin, end = words.starts[starts], words.ends[bounds[1:] - 1]
                if what == "places":
                    yield places_of(part, offsets, words, starts, bounds[1:], text_hash)
                    continue
                new = np.array([h not in seen and not seen.add(h) for h in text_hash.tolist()])
                at = np.flatnonzero(new)
                if len(at) == 0:
                    continue
                if what == "texts":
                    texts = [data[begin[i] : end[i]].tobytes() for i in at]
                    yield pa.RecordBatch.from_pydict(
                        {"id": pa.array(text_hash[at]), "text": pa.array(texts, pa.binary()).cast(pa.string())}
                    )
                else:
                    buckets = _signatures(found, ranges)[at]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "bucket": pa.array(buckets.reshape(-1).view(np.int64)),
                            "id": pa.array(np.repeat(text_hash[at], BANDS)),
                        }
                    )

    key = rows.schema["key"].dataType.simpleString()
    texts = rows.select("text")
    classes = link_similar(
        texts.mapInArrow(lambda b: cut(b, "buckets"), "bucket bigint, id bigint"),
        texts.mapInArrow(lambda b: cut(b, "texts"), "id bigint, text string"),
        lambda a, b: jaccard(a, b) >= min_similarity,
        _unweighted,
        min_similarity,
    )
    place = f"row bigint, key {key}, id bigint, start int, end int, word int, words int"
    paragraphs = rows.mapInArrow(lambda b: cut(b, "places"), place).join(classes, "id", "left")
    # Most excerpts occur once; they are left out before anything is written.
    quoted = only_repeated(rows.mapInArrow(cut_excerpts, place), "id")
    placed = stored(
        paragraphs.withColumn("root", F.coalesce("root", "id"))
        .drop("id")
        .unionByName(quoted.withColumnRenamed("id", "root")),
        "passage-places",
    )
    order = F.struct("key", "row", "start")
    first = placed.groupBy("root").agg(
        F.min(F.struct("key", "row", "start", "end")).alias("first"), F.count("*").alias("n")
    )
    # In text that repeats itself at once, an excerpt can overlap its own first copy.
    apart = (F.col("row") != F.col("first.row")) | (F.col("start") >= F.col("first.end"))
    repeats = (
        placed.join(first.where("n > 1").drop("n"), "root")
        .where(order > F.struct("first.key", "first.row", "first.start"))
        .where(apart)
    )
    in_row = Window.partitionBy("row").orderBy("start", "end")
    before = in_row.rowsBetween(Window.unboundedPreceding, -1)
    # A run goes on while at most a line break or a blank lies between two of its parts.
    new_run = F.coalesce((F.col("start") - F.max("end").over(before) > 2).cast("int"), F.lit(1))
    return (
        repeats.withColumn("new_run", new_run)
        .withColumn("run", F.sum("new_run").over(in_row))
        .groupBy("row", "run")
        .agg(
            F.first("key").alias(key_col),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max(F.col("word") + F.col("words")) - F.min("word")).alias("n_words"),
            F.min_by("first.key", "start").alias("class_id"),
        )
        .where(F.col("n_words") >= min_words)
        .drop("row", "run")
    )
