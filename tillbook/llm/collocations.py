"""Phrases whose words stand together more often than by chance, per language.

Texts are walks through a graph whose edges are runs of five words and whose nodes
are the words that two such runs share. Only the edges are counted, once for every
word that begins one; near the end of a piece of text they are shorter. Every shorter
count follows from them: a phrase occurs as often as edges leave its node, plus the
short ends of pieces that begin with it. A phrase whose node has a single way on, or
a single way in, is part of a longer phrase with the same count and is left out.

Most neighbouring words meet too rarely to be part of any result. Two first passes count
pairs, then triples of frequent pairs, in tables of fixed size, by hash. Edges end where a
pair or a triple stays below the least count. A phrase that reaches it is never cut, so
counts remain exact; two runs of words that share a slot only cost time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.storage import stored
from tillbook.llm.words import hash_words, in_chunks, mix
from tillbook.operators.ranking import top_k_per_group

EDGE_WORDS = 5
MIN_COUNT = 100
PHRASES_PER_LANG = 2000
NO_LANG = "und"
#: Each table of counts has 2 ** SLOT_BITS slots; one bit of each, 8 MB in all, is sent to every task.
SLOT_BITS = 26
#: A table is summed in parts of this many slots.
PART_SLOTS = 1 << 16
#: Slots that a task sums before it sends them on.
SLOTS_AT_ONCE = 1 << 20

_LINE_BREAKS = range(0x0A, 0x0E)
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[list(b".,;:!?") + list(_LINE_BREAKS)] = True
_AS_SPACE = np.arange(256, dtype=np.uint8)
_AS_SPACE[_BREAKS] = ord("\n")


def _hashes(batches: Iterator[pa.RecordBatch]):
    """For each run of texts: ``(words, word hashes with their language, language of
    each word, distinct languages, whether the next word stands in the same piece)``."""
    for batch in batches:
        for rows, data, offsets in in_chunks(batch, "text"):
            words = hash_words(_AS_SPACE[data], offsets)
            lang = rows.column("lang").dictionary_encode()
            names = lang.dictionary.to_pylist()
            salts = pd.util.hash_array(np.array(names, dtype=object)) if names else np.zeros(0, np.uint64)
            of_word = np.repeat(lang.indices.to_numpy(), np.diff(words.rows))
            joined = np.zeros(len(of_word), dtype=bool)
            if len(joined):
                breaks = np.concatenate([[0], np.cumsum(_BREAKS[data])])
                joined[:-1] = breaks[words.starts[1:]] == breaks[words.ends[:-1]]
                lasts = words.rows[1:] - 1
                joined[lasts[lasts >= 0]] = False
            yield words, mix(words.hashes ^ salts[of_word]), of_word, names, joined


def _slots(hashes: np.ndarray, size: int) -> np.ndarray:
    """The slot of each run of ``size`` words; those that pass the end don't count."""
    run = hashes
    for i in range(1, size):
        run = mix(run * np.uint64(3) + np.roll(hashes, -i))
    return (run >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each occurs, or the sums of ``n``."""
    if not len(keys):
        return keys, keys.astype(np.int64)
    if n is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.diff(np.append(first, len(keys))) if n is None else np.add.reduceat(n, first)


def _next(flags: np.ndarray, by: int = 1) -> np.ndarray:
    return np.append(flags[by:], np.zeros(min(by, len(flags)), dtype=bool))


class Frequent:
    """A bit for each slot: whether its runs of words may be frequent."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __call__(self, slots: np.ndarray) -> np.ndarray:
        return (self.bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def frequent_slots(texts: DataFrame, min_count: int, pairs: Frequent | None = None) -> Frequent:
    """Find the slots whose words and pairs, or triples of frequent ``pairs``, occur
    ``min_count`` times."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, hashes, _, _, joined in _hashes(batches):
            if pairs is None:
                yield np.concatenate([_slots(hashes, 1), _slots(hashes, 2)[joined]])
            else:
                linked = joined & pairs(_slots(hashes, 2))
                yield _slots(hashes, 3)[linked & _next(linked)]

    def send(held: list[np.ndarray]) -> pa.RecordBatch:
        slot, n = _count(np.concatenate(held))
        part, first = np.unique(slot // PART_SLOTS, return_index=True)
        ends = np.append(first, len(slot))[1:]
        found = [(slot % PART_SLOTS).astype(np.uint16), np.minimum(n, 65535).astype(np.uint16)]
        blobs = [pa.array([x[i:j].tobytes() for i, j in zip(first, ends)], pa.binary()) for x in found]
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *blobs], ["part", "slots", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for some in slots(batches):
            held.append(some)
            if sum(map(len, held)) >= SLOTS_AT_ONCE:
                yield send(held)
                held = []
        if held:
            yield send(held)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for part, same in groupby(rows, key=lambda row: row[0]):
            total = np.zeros(PART_SLOTS, dtype=np.int64)
            for _, found, n in same:
                total[np.frombuffer(found, np.uint16)] += np.frombuffer(n, np.uint16)
            bits = np.packbits(total >= min_count, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bits])], ["part", "bits"])

    tables = (
        texts.mapInArrow(count, "part int, slots binary, n binary")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(add, "part int, bits binary")
    )
    bits = np.zeros(((1 << SLOT_BITS) // PART_SLOTS, PART_SLOTS // 8), dtype=np.uint8)
    for row in tables.collect():
        bits[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return Frequent(bits.reshape(-1))


def _phrases(data: np.ndarray, words, first: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The words ``first[i]`` to ``first[i] + sizes[i] - 1``, in lower case, joined by spaces."""
    at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    lengths = words.ends[at] - words.starts[at] + 1  # one more for a space
    begins = np.cumsum(lengths) - lengths
    source = np.repeat(words.starts[at] - begins, lengths) + np.arange(lengths.sum())
    out = data[np.minimum(source, len(data) - 1)]
    upper = (out >= 65) & (out <= 90)
    out[upper] += 32
    out[begins + lengths - 1] = 32
    stops = np.append(begins, len(out))[np.concatenate([[0], np.cumsum(sizes)])]
    keep = np.ones(len(out), dtype=bool)
    keep[stops[1:] - 1] = False  # no space after the last word
    offsets = stops - np.arange(len(stops))
    return pa.LargeStringArray.from_buffers(
        len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out[keep])
    )


def _edges(pairs: Frequent, triples: Frequent):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, hashes, lang, names, joined in _hashes(batches):
            n = len(hashes)
            linked = joined & pairs(_slots(hashes, 2))
            going_on = linked & _next(linked) & triples(_slots(hashes, 3))
            reach = 1 + linked
            for i in range(EDGE_WORDS - 2):
                linked = linked & _next(going_on, i)
                reach += linked
            first = np.flatnonzero(pairs(_slots(hashes, 1)))
            sizes = reach[first]
            keys = np.zeros(len(first), dtype=np.uint64)
            for i in range(EDGE_WORDS):
                word = hashes[np.minimum(first + i, n - 1)]
                keys = np.where(i < sizes, mix(keys * np.uint64(3) + word), keys)
            order = np.argsort(keys)
            _, counts = _count(keys)
            kinds = order[np.cumsum(counts) - counts]
            totals = np.bincount(lang, minlength=len(names))
            found = [
                pa.DictionaryArray.from_arrays(lang[first[kinds]], names).cast(pa.string())
                if len(kinds) else pa.array([], pa.string()),
                _phrases(words.data, words, first[kinds], sizes[kinds]).cast(pa.string()),
                pa.array(counts, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(found, ["lang", "phrase", "n"])
            # All words of a language count for the phrase without words.
            all_words = [pa.array(names, pa.string()), pa.array([""] * len(names), pa.string()), pa.array(totals)]
            yield pa.RecordBatch.from_arrays(all_words, ["lang", "phrase", "n"])

    return count


def count_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT
) -> DataFrame:
    """``lang, phrase, size, n`` of all phrases of up to five words that occur
    ``min_count`` times, and of the empty phrase, which counts all words."""
    texts = docs.select(
        F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit(NO_LANG)).alias("lang"),
        F.col(f"`{text_col}`").alias("text"),
    )
    pairs = frequent_slots(texts, min_count)
    triples = frequent_slots(texts, min_count, pairs)
    edges = (
        texts.mapInArrow(_edges(pairs, triples), "lang string, phrase string, n bigint")
        .groupBy("lang", "phrase")
        .agg(F.sum("n").alias("n"))
    )
    size = F.expr("if(phrase = '', 0, length(phrase) - length(replace(phrase, ' ', '')) + 1)")
    begins = F.expr(
        "if(size = 0, array(struct('' as phrase, 0 as size)),"
        " transform(sequence(1, size), k -> struct(substring_index(phrase, ' ', k) as phrase, k as size)))"
    )
    return (
        edges.withColumn("size", size)
        .select("lang", "n", F.explode(begins).alias("x"))
        .groupBy("lang", "x.phrase", "x.size")
        .agg(F.sum("n").alias("n"))
        .where((F.col("n") >= min_count) | (F.col("size") == 0))
    )


def _without_parts(phrases: DataFrame) -> DataFrame:
    """Phrases that no longer one of the same count contains.

    It is enough to look one word further: a count can't grow with a phrase, so all
    phrases between the two have that count as well.
    """
    parts = phrases.where("size > 2").select(
        "lang",
        F.explode(
            F.array(
                F.expr("substring_index(phrase, ' ', size - 1)"),
                F.expr("substring_index(phrase, ' ', 1 - size)"),
            )
        ).alias("phrase"),
        "n",
    )
    return phrases.where("size > 1").join(parts, ["lang", "phrase", "n"], "left_anti")


def mine_phrases(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    min_count: int = MIN_COUNT,
    per_lang: int = PHRASES_PER_LANG,
) -> DataFrame:
    """The ``per_lang`` strongest phrases of two to five words of each language.

    Returns ``lang, rank, phrase, a, l, r, n, score``. A phrase is scored at its weakest
    cut: ``a`` is its count, ``l`` and ``r`` those of the parts before and after the cut,
    ``n`` the number of words of the language, and the score ``a * n / (l * r)`` in
    thousandths. Words are split at white space and compared in lower case (ASCII
    letters); no phrase crosses punctuation or a line break. Null and empty texts hold
    no words, repeated rows count each time, and a missing language is ``und``. Other
    columns are not read, whatever their names.
    """
    counts = stored(count_phrases(docs, text_col, lang_col, min_count), "phrase-counts")
    known = counts.where("size > 0").select("lang", "phrase", "n")
    totals = counts.where("size = 0").select("lang", F.col("n").alias("total"))
    cuts = (
        _without_parts(counts)
        .select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
        .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("right", F.expr("substring_index(phrase, ' ', k - size)"))
        .join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(totals, "lang")
    )
    score = F.expr(
        "(cast(1000 * a as decimal(19, 0)) * cast(total as decimal(19, 0)))"
        " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"
    )
    scored = (
        cuts.groupBy("lang", "phrase", "a", F.col("total").alias("n"))
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    top = top_k_per_group(scored, ["lang"], order, per_lang)
    return top.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
