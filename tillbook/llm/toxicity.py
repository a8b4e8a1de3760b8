"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist per document only, so training first learns which words mark toxic
documents (a lexicon of words and word beginnings), tags the words of the
labelled documents with it, and fits a two-state chain to these tagged words.
Scoring runs forward-backward over each sentence that holds a lexicon word, and
turns the words' marginals into offending spans and a calibrated score.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that are brought together for training, chosen by hash.
TRAINING_DOCUMENTS = 5000
#: Toxic training documents that a lexicon entry must account for.
MIN_SUPPORT = 3
MIN_PRECISION = 0.9
PREFIX_LETTERS = (4, 5)

_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE_END = re.compile(r"[.!?](?=\s)|\n")
_LONGEST_SENTENCE = 256


def word_features(word: str) -> list[str]:
    """The word in lower case, closed by a blank, and its first letters."""
    low = word.lower()
    return [low + " ", *[low[:n] for n in PREFIX_LETTERS if len(low) >= n]]


def learn_lexicon(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Words and word beginnings that account for the toxic documents.

    The entry that explains most of the toxic documents left is taken again and
    again. So words that merely occur in many copies of one toxic document gain
    nothing once its true markers are known.
    """
    holds: dict[str, list[int]] = defaultdict(list)
    clean: Counter[str] = Counter()
    for i, text in enumerate(texts):
        features = {f for w in set(_WORD.findall(text)) for f in word_features(w)}
        if toxic[i]:
            for f in features:
                holds[f].append(i)
        else:
            clean.update(features)
    holds = {
        f: d
        for f, d in holds.items()
        if len(d) >= MIN_SUPPORT and len(d) >= MIN_PRECISION * (len(d) + clean[f])
    }
    lexicon: list[str] = []
    left = set(np.flatnonzero(toxic).tolist())
    while holds:
        gain = {f: sum(i in left for i in d) for f, d in holds.items()}
        best = max(gain, key=lambda f: (gain[f], -clean[f], f))
        if gain[best] < MIN_SUPPORT:
            break
        lexicon.append(best)
        left -= set(holds.pop(best))
        holds = {f: d for f, d in holds.items() if gain[f] >= MIN_SUPPORT}
    return lexicon


@dataclass
class ToxicityModel:
    """Chain weights by lexicon entry, and the calibration of document scores."""

    lexicon: list[str]
    emission: np.ndarray  # by lexicon entry; the last is for all other words
    transition: np.ndarray  # 2 x 2, from state to state
    intercept: float = 0.0
    slope: float = 1.0
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def sentences(self, text: str) -> list[tuple[list[tuple[int, int]], list[int]]]:
        """Word places and entries of each sentence that holds a lexicon word."""
        if not self.lexicon:
            return []
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for f in self.lexicon:
                self._automaton.add_word(f.strip(), len(f.strip()))
            self._automaton.make_automaton()
        found, after = [], 0
        low = text.lower()
        if len(low) != len(text):  # a few letters grow in lower case
            low = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
        known = {f: i for i, f in enumerate(self.lexicon)}
        for at, length in self._automaton.iter(low):
            begin = at - length + 1
            if begin < after or (begin and _WORD.match(text, begin - 1)):
                continue
            start = max(begin - 8 * _LONGEST_SENTENCE, after)
            for m in _SENTENCE_END.finditer(text, start, begin):
                start = m.end()
            stop = _SENTENCE_END.search(text, begin)
            stop = min(stop.end() if stop else len(text), begin + 8 * _LONGEST_SENTENCE)
            words = list(_WORD.finditer(text, start, stop))
            entries = [
                next((known[f] for f in word_features(m[0]) if f in known), len(self.lexicon))
                for m in words
            ]
            after = stop
            if any(e < len(self.lexicon) for e in entries):
                found.append(([m.span() for m in words], entries))
        return found

    def marginals(self, chains: list[list[int]]) -> list[np.ndarray]:
        """Probability of the toxic state for every word of every chain."""
        if not chains:
            return []
        tags, lengths, _ = _padded(chains, len(self.lexicon))
        toxic, _, _ = _forward_backward(self.emission[tags], self.transition, lengths)
        return [toxic[i, :n] for i, n in enumerate(lengths)]

    def document_evidence(self, texts: list[str]) -> tuple[np.ndarray, list[list]]:
        """Summed evidence and offending spans ``(start, end)`` of each text."""
        sentences = [self.sentences(t) for t in texts]
        chains = self.marginals([entries for s in sentences for _, entries in s])
        evidence, spans, k = np.zeros(len(texts)), [], 0
        for i, found in enumerate(sentences):
            bad = []
            for places, _ in found:
                p = chains[k]
                evidence[i] -= np.log1p(-np.minimum(p, 0.999)).sum()
                bad += [places[j] for j in np.flatnonzero(p >= 0.5)]
                k += 1
            spans.append(bad)
        return evidence, spans

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + self.slope * np.minimum(evidence, 7.0))))


def _padded(chains: list[list[int]], plain: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(c) for c in chains])
    inside = np.arange(lengths.max()) < lengths[:, None]
    tags = np.full(inside.shape, plain)
    tags[inside] = np.concatenate([np.asarray(c) for c in chains])
    return tags, lengths, inside


def _forward_backward(
    emission: np.ndarray, transition: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Toxic marginals, expected transitions and the log of all chains' partition sums."""
    n, steps = emission.shape
    score = np.stack([np.ones_like(emission), np.exp(np.clip(emission, -30, 30))], axis=2)
    move = np.exp(transition)
    inside = np.arange(steps) < lengths[:, None]
    forward, backward = np.empty((n, steps, 2)), np.ones((n, steps, 2))
    log_z, state = 0.0, np.full((n, 2), 0.5)
    for t in range(steps):
        state = (state @ move if t else state) * score[:, t]
        total = state.sum(axis=1, keepdims=True)
        log_z += float(np.log(total[inside[:, t]]).sum())
        state = state / total
        forward[:, t] = state
    for t in range(steps - 2, -1, -1):
        back = (score[:, t + 1] * backward[:, t + 1]) @ move.T
        back /= back.sum(axis=1, keepdims=True)
        backward[:, t] = np.where(inside[:, t + 1, None], back, 1.0)
    both = forward * backward
    both /= both.sum(axis=2, keepdims=True)
    pair = forward[:, :-1, :, None] * move * (score[:, 1:] * backward[:, 1:])[:, :, None, :]
    pair /= np.maximum(pair.sum(axis=(2, 3), keepdims=True), 1e-300)
    return both[:, :, 1], (pair * inside[:, 1:, None, None]).sum(axis=(0, 1)), log_z


def fit_chain(
    chains: list[list[int]], tags: list[list[int]], n_entries: int, rounds: int = 80
) -> tuple[np.ndarray, np.ndarray]:
    """Emission and transition weights of greatest penalised likelihood."""
    emission, transition = np.zeros(n_entries + 1), np.zeros((2, 2))
    if not chains:
        return np.full(n_entries + 1, -5.0), transition
    words, lengths, inside = _padded(chains, n_entries)
    truth, _, _ = _padded(tags, 0)
    moves = np.zeros((2, 2))
    follows = inside[:, 1:]
    np.add.at(moves, (truth[:, :-1][follows], truth[:, 1:][follows]), 1)
    seen = np.bincount(words[inside], truth[inside], n_entries + 1)
    size = np.maximum(np.bincount(words[inside], minlength=n_entries + 1), 1)
    for _ in range(rounds):
        toxic, expected, _ = _forward_backward(emission[words], transition, lengths)
        found = np.bincount(words[inside], toxic[inside], n_entries + 1)
        emission += 4 * (seen - found - 0.1 * emission) / (size + 1)
        transition += (moves - expected - 0.1 * transition) / (moves.sum(axis=1).max() + 1)
    return emission, transition


def _calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the evidence, by Newton's method."""
    x = np.stack([np.ones(len(toxic)), np.minimum(evidence, 7.0)], axis=1)
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        w += np.linalg.solve(curve, x.T @ (toxic - p) - 0.1 * w)
    return float(w[0]), max(float(w[1]), 0.0)


def train(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Fit the lexicon, the chain and the calibration to labelled texts."""
    first: dict[str, int] = {}
    for text, label in zip(texts, labels, strict=True):
        first.setdefault(text or "", int(label or 0))
    texts, toxic = list(first), np.array(list(first.values()), dtype=float)
    lexicon = learn_lexicon(texts, toxic > 0)
    model = ToxicityModel(lexicon, np.zeros(len(lexicon) + 1), np.zeros((2, 2)))
    chains, tags = [], []
    for text, label in zip(texts, toxic, strict=True):
        for _, entries in model.sentences(text):
            chains.append(entries)
            tags.append([int(label > 0 and e < len(lexicon)) for e in entries])
    model.emission, model.transition = fit_chain(chains, tags, len(lexicon))
    if len(texts):
        model.intercept, model.slope = _calibrate(model.document_evidence(texts)[0], toxic)
    return model


def train_from_tables(
    docs: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Train on at most ``max_documents`` labelled documents, chosen by key hash."""
    chosen = (
        labels.select(F.col(f"`{key_col}`").alias("key"), F.col(f"`{label_col}`").alias("label"))
        .where("key is not null and label is not null")
        .groupBy("key")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(max_documents)
    )
    rows = (
        docs.select(F.col(f"`{key_col}`").alias("key"), F.col(f"`{text_col}`").alias("text"))
        .join(F.broadcast(chosen), "key")
        .orderBy("key", "text")
        .toPandas()
    )
    return train(rows["text"].tolist(), rows["label"].tolist())


def score_documents(
    docs: DataFrame, model: ToxicityModel, key_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``key_col``, ``score`` (0 to 1) and ``spans`` of offending words per document.

    Spans are code point ranges, end exclusive. Null and empty texts get the score
    of a text without evidence. Repeated rows are scored each; other columns are
    left out.
    """
    rows = docs.select(F.col(f"`{key_col}`").alias("key"), F.col(f"`{text_col}`").alias("text"))
    key = rows.schema["key"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            evidence, spans = sent.value.document_evidence(texts)
            places = [[{"start": s, "end": e} for s, e in found] for found in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(sent.value.score(evidence)), pa.array(places, span)],
                ["key", "score", "spans"],
            )

    schema = f"key {key}, score double, spans array<struct<start:int,end:int>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("key", key_col)
