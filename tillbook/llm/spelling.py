"""Spelling variants: words that differ by one letter, grouped under their commonest form.

Words are points in the space of their letter counts. One inserted or deleted letter
moves a point by one, a replaced letter moves it by one up and one down. So the variants
of a word are found by range searches in k-d trees, one tree for each word length, whose
planes part the words that hold a letter at least once, or at least twice, from the
others. A search enters the far side of a plane only while it can still reach it.
Only the few words found are compared letter by letter.

The upper levels of the trees deal the words to tasks. They are laid out on a bounded
sample of the words, but hold every word; the tasks go on with trees of their own.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.storage import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
#: A form occurs at least this many times as often as its variant.
FORM_RATIO = 2
#: The upper trees are laid out on about this many words at most.
SAMPLE_WORDS = 200_000
#: Words that a task's part of a tree should hold.
PART_WORDS = 16_000
#: Words that are compared with every search that reaches them.
LEAF_WORDS = 24
#: Pairs compared at a time, to bound memory.
PAIRS_AT_ONCE = 1 << 20

_LOWER = {c: c + 32 for c in range(65, 91)}
_MANY = 1 << 22


# ------------------------------------------------------------------ word counts


def lower_ascii(word: str) -> str:
    return word.lower() if word.isascii() else word.translate(_LOWER)


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"]
    )


def count_words(
    docs: DataFrame, text_col: str = "text", key_col: str = "doc_id", typo_every: int | None = None
) -> DataFrame:
    """``word, n``: all words of the texts, in lower case (ASCII letters only).

    With ``typo_every`` one in so many pairs of document and word loses a letter, chosen
    by a checksum of both, which plants misspellings with a known origin.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                words: Counter = Counter()
                for word, n in Counter(WORD.findall(text or "")).items():
                    words[lower_ascii(word)] += n
                if typo_every and key is not None:
                    start = zlib.crc32(f"{key}:".encode())
                    for word in list(words):
                        h = zlib.crc32(word.encode(), start)
                        if h % typo_every == 0:
                            cut = h % len(word)
                            seen[word[:cut] + word[cut + 1 :]] += words.pop(word)
                seen.update(words)
                if len(seen) > _MANY:
                    yield _counted(seen)
                    seen = Counter()
        yield _counted(seen)

    texts = docs.select(
        F.col(f"`{key_col}`").cast("string").alias("key"), F.col(f"`{text_col}`").alias("text")
    )
    counts = texts.mapInArrow(count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


# ------------------------------------------------------------------ k-d trees


def letters(words: pd.Series | list[str], length: int) -> np.ndarray:
    """Words of one length as rows of Latin-1 letters."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(-1, length)


def letter_counts(words: np.ndarray) -> np.ndarray:
    """Letter counts as 64 bits: two for each of a to z (at least one, at least two) and
    twelve for the other letters, several of which share a bit.

    The bits that differ are never more than the steps between the two count vectors.
    """
    bits = np.zeros(len(words), dtype=np.uint64)
    plain = (words >= 97) & (words <= 122)
    letter = np.where(plain, 2 * (words - 97), 52 + words % 12).astype(np.uint64)
    for column in range(words.shape[1]):
        bit = np.uint64(1) << letter[:, column]
        again = ((bits & bit) > 0) & plain[:, column]
        bits |= np.where(again, bit << np.uint64(1), bit)
    return bits


def best_plane(bits: np.ndarray, used: np.uint64) -> int | None:
    """The bit, not yet ``used``, that splits the words most evenly."""
    some = bits[:: max(1, len(bits) // 512)]
    shares = ((some[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).mean(axis=0)
    shares[(used >> np.arange(64, dtype=np.uint64)) & np.uint64(1) == 1] = 0
    plane = int(np.argmin(np.abs(shares - 0.5)))
    return plane if 0.02 < shares[plane] < 0.98 else None


def plan_parts(bits: np.ndarray, part_words: float, used: int = 0) -> tuple | None:
    """A tree of planes ``(bit, below, above)`` over a sample, with None for a part."""
    if len(bits) <= part_words:
        return None
    plane = best_plane(bits, np.uint64(used))
    if plane is None:
        return None
    above = (bits >> np.uint64(plane)) & np.uint64(1) == 1
    used |= 1 << plane
    return plane, plan_parts(bits[~above], part_words, used), plan_parts(bits[above], part_words, used)


def visits(tree: tuple | None, bits: np.ndarray, up: int, down: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(part, rows)`` for the parts that hold words within ``up`` more and ``down``
    fewer letters of each row. Parts are numbered by their way through the tree."""
    stack = [(tree, 1, np.arange(len(bits)), np.full(len(bits), up), np.full(len(bits), down))]
    while stack:
        node, part, rows, ups, downs = stack.pop()
        if not len(rows):
            continue
        if node is None:
            yield part, rows
            continue
        plane, below, above = node
        has = (bits[rows] >> np.uint64(plane)) & np.uint64(1) == 1
        lower, upper = ~has | (downs > 0), has | (ups > 0)
        stack.append((below, 2 * part, rows[lower], ups[lower], (downs - has)[lower]))
        stack.append((above, 2 * part + 1, rows[upper], (ups - ~has)[upper], downs[upper]))


def replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words of equal length differ in exactly one place."""
    return (a != b).sum(axis=1) == 1


def inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether ``long`` is ``short`` with one letter more."""
    past = np.logical_or.accumulate(short != long[:, :-1], axis=1)
    return ~(past & (short != long[:, 1:])).any(axis=1)


def near_pairs(searches: np.ndarray, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of words one letter apart; ``points`` are as long as ``searches`` or one longer."""
    same = searches.shape[1] == points.shape[1]
    verify, most, down = (replaced, 2, 1) if same else (inserted, 1, 0)
    from_bits, to_bits = letter_counts(searches), letter_counts(points)
    n = len(searches)
    stack = [(np.arange(len(points)), np.arange(n), np.ones(n, np.int8), np.full(n, down, np.int8), 0)]
    held: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0
    while stack:
        held_points, rows, ups, downs, used = stack.pop()
        if not len(rows) or not len(held_points):
            continue
        plane = None
        if len(held_points) > LEAF_WORDS:
            plane = best_plane(to_bits[held_points], np.uint64(used))
        if plane is not None:
            has = (from_bits[rows] >> np.uint64(plane)) & np.uint64(1) == 1
            above = (to_bits[held_points] >> np.uint64(plane)) & np.uint64(1) == 1
            lower, upper = ~has | (downs > 0), has | (ups > 0)
            used |= 1 << plane
            stack.append((held_points[~above], rows[lower], ups[lower], (downs - has)[lower], used))
            stack.append((held_points[above], rows[upper], (ups - ~has)[upper], downs[upper], used))
            continue
        step = max(1, PAIRS_AT_ONCE // len(held_points))
        for begin in range(0, len(rows), step):
            some = rows[begin : begin + step]
            apart = np.bitwise_count(from_bits[some][:, None] ^ to_bits[held_points][None, :])
            i, j = np.nonzero(apart <= most)
            held.append((some[i], held_points[j]))
            waiting += len(i)
            if waiting >= PAIRS_AT_ONCE:
                yield from _verified(held, searches, points, verify)
                held, waiting = [], 0
    yield from _verified(held, searches, points, verify)


def _verified(held, searches, points, verify):
    if held:
        i, j = (np.concatenate(side) for side in zip(*held))
        ok = verify(searches[i], points[j])
        yield i[ok], j[ok]


# ------------------------------------------------------------------ spark jobs


def _dealt(trees: dict[int, tuple | None]):
    """Send each word to its own part, and as a search to all parts it may reach."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pandas()
            sent = []
            for length, group in words.groupby(words.str.len()):
                bits = letter_counts(letters(group, length))
                # search or not, length of the words searched, letters more, letters fewer
                for search, searched, up, down in ((0, length, 0, 0), (1, length, 1, 1), (1, length + 1, 1, 0)):
                    for part, rows in visits(trees.get(searched), bits, up, down):
                        row = group.index.to_numpy()[rows]
                        sent.append([row, *(np.full(len(row), v) for v in (search, searched, part))])
            if sent:
                row, *where = (np.concatenate(column) for column in zip(*sent))
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(row)).columns, *map(pa.array, where)],
                    ["word", "n", "search", "length", "part"],
                )

    return deal


def _search(group: pd.DataFrame) -> pd.DataFrame:
    """For the words of one part, near words among those that were sent there."""
    # In this order the most frequent near word is the one with the lowest place.
    group = group.sort_values(["n", "word"], ascending=[False, True])
    points = group[group["search"] == 0]
    found = []

    def add(words: pd.DataFrame, others: pd.DataFrame, counts: np.ndarray, best: np.ndarray) -> None:
        some = counts > 0
        near = others.iloc[best[some]]
        found.append(
            pd.DataFrame(
                {
                    "word": words["word"].to_numpy()[some],
                    "near": near["word"].to_numpy(),
                    "near_n": near["n"].to_numpy(),
                    "n_near": counts[some],
                }
            )
        )

    length = int(group["length"].iloc[0])
    searches = group[group["search"] == 1]
    for own_length, some in searches.groupby(searches["word"].str.len()):
        if not len(points):
            break
        sides = [(np.zeros(len(f), np.int64), np.full(len(f), 1 << 60)) for f in (some, points)]
        for pair in near_pairs(letters(some["word"], own_length), letters(points["word"], length)):
            for (counts, best), at, other in zip(sides, pair, pair[::-1]):
                counts += np.bincount(at, minlength=len(counts))
                np.minimum.at(best, at, other)
        add(some, points, *sides[0])
        if own_length < length:  # words of equal length search for each other
            add(points, some, *sides[1])
    found.append(pd.DataFrame({"word": [], "near": [], "near_n": [], "n_near": []}))
    return pd.concat(found).astype({"word": object, "near": object, "near_n": "int64", "n_near": "int64"})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n``: for distinct words with counts ``n``, the number of
    words one letter apart and the most frequent of them (ties: the first by code point)."""
    total = words.count()
    share = min(1.0, SAMPLE_WORDS / max(total, 1))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(share * 1_000_000)).select("word")
    sampled = sample.toPandas()["word"]
    trees = {
        int(length): plan_parts(letter_counts(letters(group, length)), PART_WORDS * share)
        for length, group in sampled.groupby(sampled.str.len())
    }
    found = (
        words.select("word", "n")
        .mapInArrow(_dealt(trees), "word string, n bigint, search bigint, length bigint, part bigint")
        .groupBy("length", "part")
        .applyInPandas(_search, "word string, near string, near_n bigint, n_near bigint")
    )
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", "best.near", (-F.col("best.order")).alias("near_n"))
    )


def _with_roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` to the last word. Each round doubles the steps taken, and every
    step at least doubles a count, so the rounds are few."""
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        steps = stored(steps, "word-roots")
        nxt = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = steps.join(nxt, "root", "left")
        if joined.where("further is not null").isEmpty():
            break
        steps = joined.select("word", F.coalesce("further", "root").alias("root"))
    return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for distinct words with counts ``n``.

    Two words are near if one inserted, deleted or replaced letter tells them apart. A
    word's form is its most frequent near word, if that occurs at least twice as often;
    its root is the last of the forms that follow from it, or the word itself. Words hold
    only the letters of ``WORD``; all columns but ``word`` and ``n`` are ignored.
    """
    words = stored(words.select("word", "n"), "words")
    near = near_words(words)
    is_form = F.col("near_n") >= FORM_RATIO * F.col("n")
    forms = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
        "word-forms",
    )
    return _with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")


def spelling_variants(
    docs: DataFrame, text_col: str = "text", key_col: str = "doc_id", typo_every: int | None = None
) -> DataFrame:
    """:func:`group_variants` of the words with five letters or more that occur three times.

    Null and empty texts hold no words; repeated rows count each time. A row without a
    key gets no planted misspellings. Other columns are not read, whatever their names.
    """
    words = count_words(docs, text_col, key_col, typo_every)
    return group_variants(words.where((F.length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT)))
