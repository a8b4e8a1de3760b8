"""Pack tokenised documents into training sequences of fixed length.

Hierarchical residual packing: every partition packs its pieces by best fit,
longest first. Sequences that are nearly full are final. The others travel on
as single items to a quarter as many partitions, where best fit joins them,
and so on until few are left.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.storage import stored
from tillbook.llm.words import in_chunks

SEQUENCE_TOKENS = 2048
NEARLY_FULL = 0.995
MERGE_FACTOR = 4
#: Sequences that are joined in one task, a few megabytes of lengths and keys.
TASK_SEQUENCES = 50_000

END_OF_DOCUMENT = 0
SPECIAL_TOKEN = "<|endoftext|>"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CACHED_WORDS = 1_000_000
TOKENISED_BYTES = 8 << 20
#: Texts with white space after a space, or with the special token, are encoded whole.
_NOT_BY_WORD = (
    r" [\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}"
    r"\x{3000}]|<\|endoftext\|>"
)

PIECE = "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint>"


class WordTokenizer:
    """Token ids of whole texts, with each distinct word encoded once.

    A space that precedes another character than white space always begins a
    token, so a text's ids are those of its words joined, each word with the
    space before it.
    """

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self._encoding = tiktoken.Encoding(
            "byte_bpe_50k",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={SPECIAL_TOKEN: len(ranks)},
        )
        self._token_bytes = np.zeros(len(ranks) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self._token_bytes[rank] = len(token)
        self._known: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Each word's ids with the space before it.

        New words are encoded together, since each begins a token of its own, and
        remembered while there is room: the first words met are the common ones.
        """
        new = [w for w in words if w not in self._known]
        joined = "".join([f" {w}" for w in new])
        ids = self._encoding.encode_to_numpy(joined, disallowed_special=()).astype("<u4")
        size = np.cumsum([len(w.encode()) + 1 for w in new])
        ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), size, side="left") + 1
        data, found, begin = ids.tobytes(), {}, 0
        for word, end in zip(new, (4 * ends).tolist(), strict=True):
            found[word] = data[begin:end]
            begin = end
        table = [self._known.get(w) or found[w] for w in words]
        if len(self._known) < CACHED_WORDS:
            self._known.update(found)
        return table

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text, nulls as empty texts."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, _NOT_BY_WORD).to_numpy(zero_copy_only=False)
        by_word = pc.if_else(pa.array(~whole), texts, "")
        lists = pc.split_pattern(by_word, " ")
        begins = lists.offsets.to_numpy()
        words = lists.flatten().dictionary_encode()
        table = self._encode_words(words.dictionary.to_pylist())
        at = words.indices.to_numpy().astype(np.int64)
        # A text's first word has no space before it.
        firsts = pc.list_element(lists, 0).to_pylist()
        at[begins[:-1] - begins[0]] = len(table) + np.arange(len(texts))
        table += [
            np.array(self._encoding.encode_ordinary(w), dtype="<u4").tobytes() for w in firsts
        ]
        sizes = np.fromiter(map(len, table), np.int64, len(table)) // 4
        ids = np.frombuffer(b"".join(table), dtype="<u4")
        counts = sizes[at]
        ends = np.cumsum(counts)
        from_table = np.repeat((np.cumsum(sizes) - sizes)[at] - (ends - counts), counts)
        flat = ids[from_table + np.arange(len(from_table))]
        cuts = np.concatenate([[0], ends])[begins - begins[0]]
        rows = [flat[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
        for i in np.flatnonzero(whole):
            found = self._encoding.encode(texts[int(i)].as_py(), allowed_special="all")
            rows[i] = np.array(found, dtype="<u4")
        return rows


@lru_cache(maxsize=1)
def word_tokenizer(folder: str) -> WordTokenizer:
    """One tokenizer per Python process, so that tasks share the words it knows."""
    return WordTokenizer(folder)


def cut_pieces(ids: np.ndarray, limit: int) -> Iterator[tuple[int, int, int, int]]:
    """``(piece, start, length, crc32)`` of each piece of one document's ids.

    A document longer than ``limit`` is cut from its end, so only its first
    piece can be shorter.
    """
    total = len(ids)
    start, piece = 0, 0
    while start < total:
        stop = start + ((total - start - 1) % limit + 1)
        yield piece, start, stop - start, zlib.crc32(ids[start:stop])
        start, piece = stop, piece + 1


def best_fit(lengths: list[int], capacity: int) -> list[int]:
    """A bin for each item, longest first, each into the fullest bin it fits."""
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by room left
    rooms = 0  # bit r is set while some bin has exactly r tokens left
    placed, made = [0] * len(lengths), 0
    for i in order:
        need = lengths[i]
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            number = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, number, made = capacity, made, made + 1
        placed[i] = number
        left = room - need
        if left:
            open_bins[left].append(number)
            rooms |= 1 << left
    return placed


def _packed(items: list[tuple[int, list]], capacity: int, level: int) -> pa.RecordBatch:
    """Join items (tokens, pieces) into sequences with numbers of their own."""
    numbers = best_fit([n for n, _ in items], capacity)
    bins: dict[int, list] = {}
    for number, (_, pieces) in zip(numbers, items, strict=True):
        bins.setdefault(number, []).extend(pieces)
    first = (level << 56) | (TaskContext.get().partitionId() << 32)
    return pa.RecordBatch.from_pydict(
        {
            "sequence_id": pa.array([first + n for n in bins], pa.int64()),
            "used": pa.array([sum(p["length"] for p in x) for x in bins.values()], pa.int64()),
            "pieces": pa.array(list(bins.values()), _PIECES),
        }
    )


_PIECES = pa.list_(
    pa.struct(
        [
            ("doc_id", pa.int64()),
            ("piece", pa.int32()),
            ("start", pa.int64()),
            ("length", pa.int64()),
            ("ids_crc32", pa.int64()),
        ]
    )
)
_BINS = f"sequence_id bigint, used bigint, pieces array<{PIECE}>"


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    key_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """One row per piece of a document with its place in a training sequence.

    Every document is its token ids followed by id 0; a null or empty text is
    that id alone. Only documents longer than ``capacity`` are cut. Repeated rows
    are packed as often as they occur, and a null key is carried along. Other
    columns are left out. ``tokenizer_dir`` defaults to ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    end = np.array([END_OF_DOCUMENT], dtype="<u4")

    def tokenise_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(folder)
        items = []
        for batch in batches:
            for rows, _, _ in in_chunks(batch, chunk_bytes=TOKENISED_BYTES):
                keys = rows.column("doc_id").to_pylist()
                for key, ids in zip(keys, tokenizer.encode(rows.column("text")), strict=True):
                    for piece in cut_pieces(np.append(ids, end), capacity):
                        row = dict(zip(_NAMES, (key, *piece), strict=True))
                        items.append((row["length"], [row]))
        yield _packed(items, capacity, 0)

    def merge(level: int):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = [
                (row["used"], row["pieces"]) for batch in batches for row in batch.to_pylist()
            ]
            yield _packed(items, capacity, level)

        return pack

    texts = docs.select(
        F.col(f"`{key_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text")
    )
    bins = stored(texts.mapInArrow(tokenise_and_pack, _BINS), "packed-sequences")
    full = F.col("used") >= int(capacity * NEARLY_FULL)
    final = [bins.where(full)]
    open_bins, tasks = bins.where(~full), bins.rdd.getNumPartitions()
    n_open = open_bins.count()
    while n_open > 1:
        level = len(final)
        least = -(-n_open // TASK_SEQUENCES)
        tasks = max(least, tasks // MERGE_FACTOR)
        bins = stored(
            open_bins.repartition(tasks).mapInArrow(merge(level), _BINS), "packed-sequences"
        )
        final.append(bins.where(full))
        open_bins, before = bins.where(~full), n_open
        n_open = open_bins.count()
        if tasks == least and n_open > 0.95 * before:
            break
    final.append(open_bins)
    return (
        reduce(DataFrame.unionAll, final)
        .select("sequence_id", F.posexplode("pieces").alias("__at", "piece"), "pieces")
        .select(
            F.col("piece.doc_id").alias(key_col),
            *[F.col(f"piece.{c}") for c in ("piece", "start", "length", "ids_crc32")],
            "sequence_id",
            F.expr(
                "aggregate(slice(pieces, 1, __at), 0L, (n, p) -> n + p.length)"
            ).alias("offset"),
        )
    )


_NAMES = ("doc_id", "piece", "start", "length", "ids_crc32")
