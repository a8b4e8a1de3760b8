"""How likely texts are under a byte model and a word model learned from the corpus.

The byte model is prediction by partial matching. A trie of byte contexts tells what
followed the last five bytes; a byte never seen there escapes to ever shorter contexts,
which leave out all bytes that the longer ones already offered. An escape is as likely as
half of the offered bytes seen once each. All counts follow from those of six-byte runs.

The trie grows with the corpus, so it is never held in one place. Spark deals it by the
last two bytes of context, where the code length of every run in the corpus is worked out
once. Contexts of one byte, at most 65,536 counts, are sent to every task. Documents are
scored in blocks, and each block receives the code lengths of the runs that stand in it.
The word model's counts travel the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.storage import stored
from tillbook.llm.words import hash_words, in_chunks

ORDER = 5
#: Stands before and after every text, and never occurs in UTF-8.
END = 255
#: Text scored together; more than this only for a longer document.
BLOCK_BYTES = 32 << 20
CHUNK_BYTES = 2 << 20
#: Runs, and words, that are sent to every task at most, with 16 bytes each.
COMMON = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_DOCUMENT, _RUN, _WORD = 0, 1, 2


# ------------------------------------------------------------------ byte runs


def byte_runs(data: np.ndarray, words) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the five before it, and where each text begins.

    A text is its words in lower case (ASCII letters) with a space between them and
    :data:`END` around them. The byte itself is lowest; the nearest context is highest.
    """
    sizes = words.ends - words.starts
    before = np.concatenate([[0], np.cumsum(sizes + 1)])
    lengths = np.maximum(before[words.rows[1:]] - before[words.rows[:-1]], 1)
    begins = np.cumsum(lengths + ORDER) - lengths
    of_word = np.repeat(np.arange(len(lengths)), np.diff(words.rows))
    place = begins[of_word] + before[:-1] - before[words.rows[of_word]]
    symbols = np.full(int(lengths.sum()) + ORDER * len(lengths), END, dtype=np.uint8)
    letter = np.repeat(place - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    source = np.repeat(words.starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    symbols[letter] = _LOWER[data[source]]
    spaces = place + sizes
    inner = np.ones(len(spaces), dtype=bool)
    inner[words.rows[1:][np.diff(words.rows) > 0] - 1] = False
    symbols[spaces[inner]] = 32
    wide = symbols.astype(np.int64)
    runs = wide[ORDER:].copy()
    for back in range(1, ORDER + 1):
        runs |= wide[ORDER - back : len(wide) - back] << (8 * (ORDER + 1 - back))
    first = np.cumsum(lengths) - lengths
    own = np.repeat(begins - ORDER - first, lengths) + np.arange(lengths.sum())
    return runs[own], first


def code_lengths(runs: np.ndarray, n: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The log10 probability of the last byte of each of ``runs``.

    The distinct ``runs`` share two bytes of context and occurred ``n`` times in training;
    all that occurred there must be given. ``pairs`` counts each byte after each other one.
    """
    total = np.zeros(len(runs))
    undecided = np.ones(len(runs), dtype=bool)

    def offer(count: np.ndarray, left: np.ndarray, kinds: np.ndarray) -> None:
        """One context's offer: ``count`` of the byte among ``left``, of which ``kinds`` differ."""
        nonlocal undecided
        found = undecided & (count > 0)
        total[found] += np.log10((count[found] - 0.5) / left[found])
        undecided = undecided & ~found
        escaped = undecided & (left > 0)
        total[escaped] += np.log10(kinds[escaped] / 2 / left[escaped])

    last = runs & 255
    upper = None  # of the next longer context: (place of rows, first rows, context, counts, kinds)
    for order in range(ORDER, 1, -1):
        keys = (runs >> (8 * (ORDER + 1 - order)) << 8) | last
        keys, first, at = np.unique(keys, return_index=True, return_inverse=True)
        count = np.bincount(at, n)
        context = np.unique(keys >> 8, return_inverse=True)[1]
        seen, kinds = np.bincount(context, count), np.bincount(context, count > 0)
        left, new = seen[context][at], kinds[context][at]
        if upper is not None:
            upper_at, upper_first, upper_context, upper_count, upper_kinds = upper
            offered = np.bincount(upper_context, np.where(upper_count > 0, count[at[upper_first]], 0))
            left = left - offered[upper_context][upper_at]
            new = new - upper_kinds[upper_context][upper_at]
        offer(count[at], left, new)
        upper = at, first, context, count, kinds
    known = np.zeros(256, dtype=bool)
    known[keys[count > 0] & 255] = True
    for count in (pairs[runs[0] >> (8 * ORDER)], pairs.sum(axis=0)):
        fresh = count[~known]
        full = np.ones(len(runs))
        offer(count[last], full * fresh.sum(), full * (fresh > 0).sum())
        known = known | (count > 0)
    total[undecided] -= np.log10(max(256 - known.sum(), 1))
    return total


# ------------------------------------------------------------------ spark jobs


def _counted(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of ``n``."""
    if not len(keys):
        return keys, n
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(n[order], first)


def _distinct(keys: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how many of each are learned from."""
    found = np.unique_counts(keys).values
    taught, times = np.unique_counts(keys[learn])
    n = np.zeros(len(found), np.int64)
    n[np.searchsorted(found, taught)] = times
    return found, n


def _blocks(fields: list[str]):
    """Pass documents on with the number of their block; add what stands in each block."""

    def row_batch(block: int, kind: int, columns: list[pa.Array]) -> pa.RecordBatch:
        size = len(columns[0])
        number = [pa.array(np.full(size, block)), pa.array(np.full(size, kind, np.int32))]
        return pa.RecordBatch.from_arrays([*number, *columns], fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        held: dict[int, list] = {_RUN: [], _WORD: []}
        size = 0
        types: list[pa.DataType] = []

        def counts() -> Iterator[pa.RecordBatch]:
            for kind, parts in held.items():
                code, n = _counted(*map(np.concatenate, zip(*parts)))
                yield row_batch(block, kind, [*(pa.nulls(len(code), t) for t in types), pa.array(code), pa.array(n)])
                parts.clear()

        for batch in batches:
            types = batch.schema.types
            for docs, data, offsets in in_chunks(batch, "text", CHUNK_BYTES):
                if size and size + len(data) > BLOCK_BYTES:
                    yield from counts()
                    block, size = block + 1, 0
                size += len(data) + docs.num_rows
                words = hash_words(data, offsets)
                runs, first = byte_runs(data, words)
                learn = docs.column("learn").to_numpy(zero_copy_only=False)
                lengths = np.diff(np.append(first, len(runs)))
                held[_RUN].append(_distinct(runs, np.repeat(learn, lengths)))
                held[_WORD].append(_distinct(words.hashes.view(np.int64), np.repeat(learn, np.diff(words.rows))))
                no_counts = [pa.nulls(docs.num_rows, pa.int64())] * 2
                yield row_batch(block, _DOCUMENT, [*docs.columns, *no_counts])
        if size:
            yield from counts()

    return cut


def _model(counts: DataFrame) -> DataFrame:
    """``kind, code, n, value``: the log probability of each run, the count of each word."""
    summed = stored(counts.groupBy("kind", "code").agg(F.sum("n").alias("n")), "model-counts")
    runs = summed.where(F.col("kind") == _RUN)
    pair = F.shiftright("code", 8 * ORDER) * 256 + F.col("code").bitwiseAND(255)
    pairs = np.zeros(256 * 256, dtype=np.int64)
    for row in runs.groupBy(pair.alias("pair")).agg(F.sum("n").alias("n")).toLocalIterator():
        pairs[row["pair"]] = row["n"]
    pairs = pairs.reshape(256, 256)

    def code(group: pd.DataFrame) -> pd.DataFrame:
        value = code_lengths(group["code"].to_numpy(), group["n"].to_numpy(), pairs)
        return pd.DataFrame({"kind": _RUN, "code": group["code"], "n": group["n"], "value": value})

    schema = "kind int, code bigint, n bigint, value double"
    coded = runs.groupBy(F.shiftright("code", 8 * (ORDER - 1)).alias("context")).applyInPandas(code, schema)
    words = summed.where(F.col("kind") == _WORD)
    return coded.unionByName(words.select("kind", "code", "n", F.col("n").cast("double").alias("value")))


def _common(model: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Codes, in order, and values of the commonest runs and words, :data:`COMMON` of each at most."""
    level = F.floor(F.log2(F.col("n") + 1))
    sizes = model.groupBy("kind", level.alias("level")).count().orderBy(F.desc("level")).collect()
    common = {}
    for kind in (_RUN, _WORD):
        total, least = 0, 1 << 30
        for row in sizes:
            if row["kind"] == kind:
                total += row["count"]
                if total > COMMON:
                    break
                least = row["level"]
        some = model.where((F.col("kind") == kind) & (level >= least)).select("code", "value").toArrow()
        some = some.sort_by("code")
        common[kind] = some.column("code").to_numpy(), some.column("value").to_numpy()
    return common


def _place(codes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return np.minimum(np.searchsorted(codes, wanted), max(len(codes) - 1, 0))


def _rare(common: dict[int, np.ndarray]):
    """Leave out the codes that every task has."""

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, code = batch.column("kind").to_numpy(), batch.column("code").to_numpy()
            keep = np.ones(len(code), dtype=bool)
            for kind, codes in common.items():
                if len(codes):
                    keep &= (kinds != kind) | (codes[_place(codes, code)] != code)
            yield batch.filter(pa.array(keep))

    return rare


def _scored(common: dict[int, tuple[np.ndarray, np.ndarray]], tokens: int, kinds: int, trained_texts: int):
    """Score the documents of one block with the common and its own part of the models."""
    floor = np.log10(max(tokens + kinds + 1, 1))

    def score(docs: pa.Table, model: pa.Table) -> pa.Table:
        tables = {}
        for kind in (_RUN, _WORD):
            some = np.flatnonzero(model.column("kind").to_numpy() == kind)
            code = np.concatenate([common[kind][0], model.column("code").to_numpy()[some]])
            value = np.concatenate([common[kind][1], model.column("value").to_numpy()[some]])
            tables[kind] = pd.Index(code), value  # its hash table is faster than a search
        found = []
        for batch in docs.combine_chunks().to_batches():
            for rows, data, offsets in in_chunks(batch, "text", CHUNK_BYTES):
                words = hash_words(data, offsets)
                runs, first = byte_runs(data, words)
                codes, values = tables[_RUN]
                fit = np.add.reduceat(values[codes.get_indexer(runs)], first)
                codes, values = tables[_WORD]
                known = values[codes.get_indexer(words.hashes.view(np.int64))]
                # A last count for each text: that of its end.
                n = np.insert(known, words.rows[1:], trained_texts)
                begins = words.rows[:-1] + np.arange(len(words.rows) - 1)
                found.append(
                    pa.RecordBatch.from_arrays(
                        [
                            rows.column("key"),
                            rows.column("learn"),
                            pa.array(np.diff(words.rows) + 1),
                            pa.array(np.add.reduceat((n > 0).astype(np.int64), begins)),
                            pa.array(np.full(len(begins), tokens)),
                            pa.array(np.add.reduceat(np.log10(n + 1) - floor, begins)),
                            pa.array(fit),
                        ],
                        ["key", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                    )
                )
        return pa.Table.from_batches(found)

    return score


def score_texts(
    docs: DataFrame, learn: Column | None = None, text_col: str = "text", key_col: str = "doc_id"
) -> DataFrame:
    """The log10 probability of every document under both models.

    The models learn from the rows where ``learn`` holds (all by default). Returns ``key``,
    ``learned``, ``n_tokens`` (words, and one end), ``n_known`` (tokens met in training),
    ``train_tokens``, ``base_score`` (word counts with one added) and ``score`` (byte
    model). Both see the words in lower case; the byte model with one space between them.
    A null or empty text is an end alone. Repeated rows are scored and counted each time.
    Other columns are not read, whatever their names.
    """
    texts = docs.select(
        F.col(f"`{key_col}`").alias("key"),
        F.coalesce(F.lit(True) if learn is None else learn, F.lit(False)).alias("learn"),
        F.col(f"`{text_col}`").alias("text"),
    )
    key_type = texts.schema["key"].dataType.simpleString()
    fields = ["block", "kind", "key", "learn", "text", "code", "n"]
    schema = f"block bigint, kind int, key {key_type}, learn boolean, text string, code bigint, n bigint"
    blocks = stored(texts.mapInArrow(_blocks(fields), schema), "text-blocks")
    counts = blocks.where(F.col("kind") != _DOCUMENT).select("block", "kind", "code", "n")
    model = stored(_model(counts), "language-model")
    texts = blocks.where(F.col("kind") == _DOCUMENT).select("block", "key", "learn", "text")
    trained = texts.where("learn").count()
    words = model.where(F.col("kind") == _WORD)
    size = words.agg(F.sum("value"), F.count_if(F.col("value") > 0)).first()
    totals = int(size[0] or 0) + trained, size[1] + (trained > 0), trained
    common = _common(model)
    needed = (
        counts.select("block", "kind", "code")
        .mapInArrow(_rare({kind: codes for kind, (codes, _) in common.items()}), "block bigint, kind int, code bigint")
        .join(model, ["kind", "code"])
        .select(F.col("block").alias("in_block"), "kind", "code", "value")
    )
    return (
        texts.groupBy("block")
        .cogroup(needed.groupBy("in_block"))
        .applyInArrow(
            _scored(common, *totals),
            f"key {key_type}, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
            " base_score double, score double",
        )
    )
