"""Language model scores, phrases and spelling variants against plain versions of their rules.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillbook.llm.collocations import mine_phrases
from tillbook.llm.language_model import END, ORDER, score_texts
from tillbook.llm.spelling import group_variants, spelling_variants

SCHEMA = "doc_id bigint, lang string, text string, word string, n string, block string, code string"


def lower(text: str) -> str:
    """Lower case for A to Z only."""
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def rows():
    """Prose from few syllables, with odd rows: nulls, empty, repeated and very long texts."""
    rng = random.Random(5)
    stems = ["".join(rng.choices(["la", "ber", "to", "ñi", "É", "sun"], k=rng.randint(1, 4))) for _ in range(60)]

    def prose(n):
        return "".join(rng.choice(stems) + rng.choice([" ", " ", " ", " \t", ", ", ".\n"]) for _ in range(n))

    out = [(i, rng.choice(["en", "de", None]), prose(rng.randint(1, 200))) for i in range(60)]
    out += [(100, "en", None), (101, None, ""), (102, "de", " \n\t "), (None, "en", prose(50))]
    out += [(7, "en", "Sun laber, sun LABER; to"), (7, "en", "Sun laber, sun LABER; to")]
    out.append((103, "en", prose(20_000) + "中文 laber laber laber"))
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "x", "x", "x", "x") for row in rows], SCHEMA)


# ------------------------------------------------------------------ language model


def scores_by_rule(rows, learned):
    """Each text's base score and byte model score, from plain dictionaries."""
    contexts, words = defaultdict(Counter), Counter()

    def symbols(text):
        found = re.findall("[^\x20\x09-\x0d]+", lower(text or ""))
        return found, bytes([END] * ORDER) + " ".join(found).encode() + bytes([END])

    for row in rows:
        if learned(row):
            found, text = symbols(row[2])
            words.update([*found, None])
            for i in range(ORDER, len(text)):
                for size in range(ORDER + 1):
                    contexts[text[i - size : i]][text[i]] += 1
    total = sum(words.values())

    def log_probability(context, byte):
        gone, result = set(), 0.0
        for start in range(ORDER + 1):
            offer = {b: n for b, n in contexts.get(context[start:], {}).items() if b not in gone}
            n = sum(offer.values())
            if byte in offer:
                return result + math.log10((offer[byte] - 0.5) / n)
            if n:
                result += math.log10(len(offer) / 2 / n)
                gone |= set(offer)
        return result - math.log10(256 - len(gone))

    for row in rows:
        found, text = symbols(row[2])
        tokens = [*found, None]
        base = sum(math.log10((words[t] + 1) / (total + len(words) + 1)) for t in tokens)
        score = sum(log_probability(text[i - ORDER : i], text[i]) for i in range(ORDER, len(text)))
        yield row[0], len(tokens), sum(words[t] > 0 for t in tokens), total, base, score


def by_key(row):
    return row[0] is None, row[0] or 0


def test_scores_follow_the_rule(docs, rows):
    got = score_texts(docs, learn=F.col("doc_id") % 3 != 0).collect()
    expected = list(scores_by_rule(rows, lambda row: row[0] is not None and row[0] % 3 != 0))
    assert len(got) == len(expected)
    for g, e in zip(sorted(got, key=by_key), sorted(expected, key=by_key)):
        assert (g.key, g.n_tokens, g.n_known, g.train_tokens) == e[:4]
        assert g.base_score == pytest.approx(e[4], rel=1e-9)
        assert g.score == pytest.approx(e[5], rel=1e-9)


def test_probabilities_of_all_next_bytes_add_up_to_one(spark):
    texts = ["abab", "abac", "b"]
    endings = spark.createDataFrame([(i, "ab" + chr(i)) for i in range(33, 127) if not 65 <= i <= 90], "doc_id int, text string")
    learned = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    scored = score_texts(learned.union(endings), learn=F.col("doc_id") >= 1000).where("not learned")
    assert sum(10**r.score for r in scored.collect()) < 1


def test_scores_of_an_empty_table(docs):
    assert score_texts(docs.limit(0)).count() == 0


# ------------------------------------------------------------------ phrases


def phrases_by_rule(rows, least, per_lang):
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for i in range(len(words)):
                for size in range(1, min(5, len(words) - i) + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    for lang, seen in counts.items():
        candidates = {p for p, n in seen.items() if len(p) > 1 and n >= least}
        parts = {
            p[i:j]
            for p in candidates
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and seen[p] >= seen[p[i:j]]
        }
        scored = []
        for p in candidates - parts:
            score, k = min(
                (1000 * seen[p] * totals[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p))
            )
            scored.append((-score, -seen[p], " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:per_lang], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize("least, per_lang", [(3, 40), (20, 1000)])
def test_phrases_follow_the_rule(docs, rows, least, per_lang):
    got = mine_phrases(docs, min_count=least, per_lang=per_lang).collect()
    expected = sorted(phrases_by_rule(rows, least, per_lang))
    assert expected
    assert sorted(map(tuple, got)) == expected


def test_phrases_do_not_depend_on_partitions(docs):
    one, many = (
        sorted(map(tuple, mine_phrases(docs.repartition(n), min_count=5).collect())) for n in (1, 40)
    )
    assert one == many


def test_phrases_of_an_empty_table(docs):
    assert mine_phrases(docs.limit(0)).count() == 0


# ------------------------------------------------------------------ spelling


def variants_by_rule(counts):
    def one_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    near = {w: [v for v in counts if one_apart(v, w)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, n, len(near[word]), counts.get(form[word])


def test_variants_follow_the_rule(docs, rows):
    counts = Counter()
    for key, _, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = lower(word)
            h = zlib.crc32(f"{key}:{word}".encode())
            if key is not None and h % 7 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    got = spelling_variants(docs, typo_every=7).collect()
    assert {tuple(r) for r in got} == set(variants_by_rule(counts))
    assert any(r.form and r.root != r.form for r in got)


def test_variants_are_found_across_parts(spark, monkeypatch):
    """With small parts and leaves, searches must cross the planes between them."""
    monkeypatch.setattr("tillbook.llm.spelling.PART_WORDS", 20)
    rng = random.Random(3)
    words = {"".join(rng.choices("abcdé", k=rng.randint(5, 7))): rng.randint(3, 99) for _ in range(900)}
    words |= {"a" * 40: 5, "a" * 41: 50, "ab" * 20: 5}
    table = spark.createDataFrame(list(words.items()), "word string, n bigint")
    assert {tuple(r) for r in group_variants(table).collect()} == set(variants_by_rule(words))


def test_variants_of_an_empty_table(docs):
    assert spelling_variants(docs.limit(0)).count() == 0
