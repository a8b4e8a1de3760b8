"""Corpus operators against plain versions of their rules, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tillbook.llm import packing, personal_data, suffix_dedup
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.line_templates import drop_recurring_lines, parse_templates
from tillbook.llm.paragraph_dedup import repeated_passages
from tillbook.llm.linking import link_similar
from tillbook.llm.quality_rules import host_verdicts, judge_documents
from tillbook.llm.sharding import shuffle_into_shards
from tillbook.llm.toxicity import score_documents, train, train_from_tables
from tillbook.llm.weighted_minhash import _bags, _weights, near_duplicates, shingle_rarity, weighted_jaccard
from tillbook.llm.words import distinct_shingles, text_buffers

SCHEMA = "doc_id bigint, text string, source string, shard string, row string, key string"


def prose(seed: int, n_words: int) -> str:
    """Invented prose without repeated phrases."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 8))) for _ in range(n_words)]
    for i in range(9, n_words, 10):
        words[i] += "."
    return " ".join(words)


@pytest.fixture(scope="module")
def odd_rows():
    """Nulls in every column, empty and repeated rows, a long text, clashing columns."""
    long_text = prose(1, 30_000)
    return [
        (1, prose(2, 80), "a", "x", "x", "x"),
        (1, prose(2, 80), "a", "x", "x", "x"),
        (2, None, None, None, None, None),
        (None, "", "a", "x", "x", "x"),
        (None, prose(3, 60), None, "x", "x", "x"),
        (3, long_text, "b", "x", "x", "x"),
        (4, " \n\t ", "b", "x", "x", "x"),
        (5, "Äé🙂 " * 70, "b", "x", "x", "x"),
    ]


@pytest.fixture(scope="module")
def odd_docs(spark, odd_rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "docs")
    spark.createDataFrame(odd_rows, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def docs_of(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, source) for i, t in enumerate(texts)], "doc_id bigint, text string, source string")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (3, 0), (None, 1), (4, None)], "doc_id bigint, toxic int")


def operators(labels, benchmark):
    return {
        "near_duplicates": near_duplicates,
        "personal_data": personal_data.find_personal_data,
        "line_templates": drop_recurring_lines,
        "shards": shuffle_into_shards,
        "toxicity": lambda d: score_documents(d, train_from_tables(d, labels)),
        "packing": lambda d: packing.pack_documents(d).groupBy("doc_id", "sequence_id", "offset").count(),
        "substrings": suffix_dedup.remove_repeated_strings,
        "quality": judge_documents,
        "contamination": lambda d: find_contamination(d, benchmark),
        "passages": repeated_passages,
    }


ONE_ROW_EACH = ("near_duplicates", "personal_data", "line_templates", "shards", "toxicity", "substrings", "quality")


@pytest.mark.parametrize("name", list(operators(None, None)))
def test_odd_and_empty_tables(spark, odd_docs, labels, name):
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "too short")], "item_id bigint, text string")
    operator = operators(labels, benchmark)[name]
    assert operator(odd_docs.limit(0)).count() == 0
    n = operator(odd_docs).count()
    if name in ONE_ROW_EACH:
        assert n == odd_docs.count()


def test_quality_measures_match_plain_counts(spark, odd_docs, odd_rows):
    texts = [r[1] for r in odd_rows] + ["a b c a b c\n\na b\na b # $", "x x x x x", "one two"]
    got = {r.doc_id: r for r in judge_documents(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        often = Counter(windows)
        covered = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words),
            sum(map(len, words)),
            len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len(covered),
        )
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_only_hosts_that_mostly_fail_are_rejected(spark):
    rows = [("good", i % 10 == 0) for i in range(200)] + [("bad", True)] * 200 + [("tiny", True)]
    measured = spark.createDataFrame(rows, "host string, base_failed boolean")
    verdicts = {r.host: r for r in host_verdicts(measured, "host").collect()}
    assert verdicts["bad"].host_failed and not verdicts["good"].host_failed
    assert 0.5 < verdicts["tiny"].failure_rate < 1


def test_spans_equal_the_plain_patterns():
    rng = random.Random(3)
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 14 <= len(d := re.sub("[ -]", "", m)) <= 19 and personal_data.luhn(d),
        ),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    made_up = ["mail a.b@c.example.org, card 4111 1111 1111 1111, call +1 (555) 010-9999 from 10.0.0.255"]
    made_up += ["".join(rng.choices("0123456789..@@ab+-() é🙂41", k=60)) for _ in range(5000)]
    for text in made_up:
        want = {
            (kind, *m.span())
            for kind, (pattern, valid) in checks.items()
            for m in re.finditer(pattern, text)
            if valid(m[0])
        }
        assert {s for s in personal_data.find_spans(text) if s[0] in checks} == want


def test_credentials_and_accounts_are_found():
    # Made up for the test, apart from the documented example account number.
    text = "IBAN GB82 WEST 1234 5698 7654 32, ftp://me:hunter2@host/x password=abc123 IBAN GB83 WEST 1234 5698 7654 32"
    found = [(kind, text[i:j]) for kind, i, j in personal_data.find_spans(text)]
    assert found == [("account", "GB82 WEST 1234 5698 7654 32"), ("login", "me:hunter2"), ("secret", "abc123")]


def test_shards_hold_every_row_once_in_gapless_slots(spark, tmp_path):
    texts = [None, "", *[prose(i, 5) for i in range(500)]]
    docs_of(spark, texts).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    rows = shuffle_into_shards(docs, n_shards=7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(502))
    for shard in range(7):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (71, 72)
    assert rows == shuffle_into_shards(docs, n_shards=7).collect()
    order = [r.doc_id for r in sorted(rows, key=lambda r: (r.slot, r.shard))]
    assert np.abs(np.corrcoef(order, range(502))[0, 1]) < 0.2


def test_token_ids_equal_the_public_tokenizer(tmp_path):
    import os

    from tokenizers import Tokenizer

    public = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(5)
    texts = ["", " ", "a  b", "x <|endoftext|> y", "it's  \n ok", prose(4, 300)]
    texts += ["".join(rng.choices(" \n\tab'1. é\x1c\x85sll🙂", k=25)) for _ in range(3000)]
    got = packing.WordTokenizer(os.environ["TOKENIZER_DIR"]).encode(pa.array(texts))
    for text, ids in zip(texts, got, strict=True):
        assert ids.tolist() == public.encode(text, add_special_tokens=False).ids


def test_packed_pieces_restore_every_document(spark):
    import os

    texts = [None, "", *[prose(i, n) for i, n in enumerate([5, 900, 40, 3000, 200, 700, 1200])]]
    rows = packing.pack_documents(docs_of(spark, texts)).collect()
    tokenizer = packing.word_tokenizer(os.environ["TOKENIZER_DIR"])
    for i, ids in enumerate(tokenizer.encode(pa.array(texts))):
        ids = np.append(ids, np.zeros(1, "<u4"))
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
        assert sum(r.length for r in pieces) == len(ids)
        assert all(r.length == 2048 for r in pieces[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length]) for r in pieces)
    used: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 2048


@pytest.mark.parametrize("seed", range(3))
def test_best_fit_fills_bins_without_overflow(seed):
    lengths = np.random.default_rng(seed).integers(1, 101, 2000).tolist()
    bins = packing.best_fit(lengths, 100)
    used = np.bincount(bins, lengths)
    assert used.max() <= 100 and used.sum() == sum(lengths)
    # Longest-first best fit needs at most 11/9 of the fewest bins, plus one.
    fewest = max(sum(lengths) / 100, sum(n > 50 for n in lengths))
    assert len(used) <= 11 / 9 * fewest + 1


def test_repeated_strings_are_removed_exactly(spark):
    shared, rng = prose(9, 60), random.Random(2)
    texts = [prose(i, 50) + shared[rng.randrange(99) :] + prose(i + 50, 20) for i in range(20)]
    texts += [shared, shared, "ab " * 100, "ab " * 90, "é" * 200, None, "x" * 99, "x" * 99, texts[3]]
    rows = suffix_dedup.remove_repeated_strings(docs_of(spark, texts)).collect()
    seen: set[bytes] = set()
    for r in sorted(rows, key=lambda r: r.doc_id):
        data = (texts[r.doc_id] or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            if window in seen:
                gone[i : i + 100] = True
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone[:-1], strict=True) if not g)
        assert hashlib.sha256(r.kept).digest() == hashlib.sha256(kept).digest()
        assert (r.n_removed, r.n_spans) == (gone.sum(), (gone[1:] & ~gone[:-1]).sum() + gone[0])


def test_suffix_ranks_order_suffixes():
    data = np.random.default_rng(1).integers(97, 99, 3000).astype(np.uint8)
    suffixes = [bytes(data[i : i + 64]).ljust(64, b"\0") for i in range(len(data))]
    rank = suffix_dedup.suffix_ranks(data, 64)
    order = np.argsort(rank, kind="stable")
    assert [suffixes[i] for i in order] == sorted(suffixes)


def test_near_copies_share_a_class_and_others_do_not(spark):
    base = [prose(i, 150) for i in range(6)]
    edited = [t.replace(t.split()[70], "changed") for t in base[:4]]
    docs = docs_of(spark, [*base, *edited, base[5], None, ""])
    classes = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert classes == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 0, 7: 1, 8: 2, 9: 3, 10: 5, 11: 11, 12: 11}


def test_near_copies_are_linked_in_a_large_group_too(spark):
    copies = [prose(300, 200)]
    for i in range(19):
        words = copies[0].split()
        for at in (30 + i, 90 + i, 150 + i):
            words[at] = f"edit{i}"
        copies.append(" ".join(words))
    docs = docs_of(spark, copies + [prose(i, 200) for i in range(400, 440)])
    classes = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert classes == {i: 0 if i < 20 else i for i in range(60)}


def test_every_shingle_weighs_by_its_document_frequency(spark):
    # Made-up texts: the first five words are in all 40, the next in every tenth, the last in one.
    texts = [f"a b c d e {'f g h i j' if i % 10 == 0 else ''} only{i} k l m n" for i in range(40)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    data, offsets = text_buffers(pa.array(["a b c d e", "f g h i j", "only7 k l m n"]))
    found, counts, _ = _bags(data, offsets)
    for n in (1, 13):  # the split of the table doesn't matter
        weights = _weights(found, counts, shingle_rarity(docs.repartition(n)))
        assert np.allclose(weights, np.log(41 / np.array([41, 5, 2])) + 1)


def test_rare_shingles_keep_their_own_frequency_in_a_large_table(spark):
    # Made-up texts of 400 random words: together they have more shingles than hashes of 20 bits.
    text = "concat_ws(' ', transform(sequence(1, 400), i -> hex(xxhash64(id, i)))) as text"
    docs = spark.range(4000).selectExpr(text).unionAll(spark.createDataFrame([("a b c d e",)] * 2, "text string"))
    rare = docs.first().text.split()[:5]
    data, offsets = text_buffers(pa.array([" ".join(rare), "a b c d e"]))
    found, counts, _ = _bags(data, offsets)
    weights = _weights(found, counts, shingle_rarity(docs))
    assert np.allclose(weights, np.log(4003 / np.array([2, 3])) + 1)


def test_bucket_mates_are_linked_as_by_all_pairs(spark):
    # Texts are numbers; those at most 1 apart are similar, so classes are runs without gaps.
    rng = random.Random(8)
    values = rng.sample(range(120), 80)
    texts = spark.createDataFrame([(rng.getrandbits(60), str(v)) for v in values], "id bigint, text string")
    buckets = texts.selectExpr("1L as bucket", "id")

    def similar(a, b):
        return np.array([abs(int(x) - int(y)) <= 1 for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)])

    rows = link_similar(buckets, texts, similar).join(texts, "id").collect()
    classes: dict[int, set[int]] = {}
    for r in rows:
        classes.setdefault(r.root, set()).add(int(r.text))
    runs, values = [], sorted(values)
    for v in values:
        if v - 1 in values:
            runs[-1].add(v)
        else:
            runs.append({v})
    assert sorted(classes.values(), key=min) == runs


def test_texts_that_merely_resemble_each_other_are_not_compared(spark):
    # Made-up copies of one text: the first 30 have one edit, the others so many that they are like none.
    base, texts = prose(300, 200).split(), []
    for i in range(150):
        words = list(base)
        for at in range(i % 7, 200, 200 if i < 30 else 25):
            words[at] = f"edit{i}"
        texts.append((i, " ".join(words)))
    texts = spark.createDataFrame(texts, "id bigint, text string")
    compared = spark.sparkContext.accumulator(0)

    def bags(data, offsets):
        found, counts, ranges = distinct_shingles(data, offsets)
        return found, counts.astype(float), ranges

    def similar(a, b):
        compared.add(len(a))
        return weighted_jaccard(a, b, None) >= 0.8

    rows = link_similar(texts.selectExpr("1L as bucket", "id"), texts, similar, bags, 0.8).collect()
    assert len(rows) == 150 and len({r.root for r in rows}) == 121
    assert len({r.root for r in rows if r.id < 30}) == 1
    assert compared.value < 300  # of 11,175 pairs


def test_quoted_passages_are_found_after_their_first_occurrence(spark):
    passage = prose(99, 70)
    texts = [f"{prose(i, 40)} {passage}\n{prose(i + 20, 30)}" for i in range(10)] + [prose(77, 100)]
    found = repeated_passages(docs_of(spark, texts)).collect()
    assert {r.doc_id for r in found} == set(range(1, 10))
    for r in found:
        assert r.class_id < r.doc_id and texts[r.doc_id][r.start : r.end] in passage


def test_passages_inside_a_line_are_found(spark):
    passages = [prose(i, 57) for i in range(100, 120)]
    passages += [prose(i, 51).replace(".", "") for i in range(120, 130)]
    texts = [f"{prose(i + k, 34)} {p} {prose(i + k + 500, 36)}" for k in (1000, 2000) for i, p in enumerate(passages)]
    found = {r.doc_id: r for r in repeated_passages(docs_of(spark, texts)).collect()}
    assert set(found) == set(range(30, 60))
    for i, r in found.items():
        assert r.class_id == i - 30 and texts[i][r.start : r.end] in passages[i - 30]


def test_reordered_benchmark_passages_are_found(spark):
    item = prose(50, 40)
    words = item.split()
    swapped = " ".join(words[20:] + words[:20])
    docs = docs_of(spark, [f"{prose(1, 30)} {swapped} {prose(2, 9)}", prose(3, 90), words[0]])
    benchmark = spark.createDataFrame([(7, item), (8, prose(60, 30))], "item_id bigint, text string")
    for block_bytes in (1, 1 << 20):
        found = find_contamination(docs, benchmark, block_bytes=block_bytes).collect()
        assert [(r.doc_id, r.item_id, r.coverage) for r in found] == [(0, 7, 1.0)]


def test_boilerplate_goes_and_copied_documents_stay(spark):
    texts = [f"{prose(i, 30)}\nPage {i} of our site, contact Ms {prose(i, 1)} today\n{prose(i + 99, 30)}" for i in range(15)]
    texts += [f"{prose(500, 20)}\n{prose(501, 20)}"] * 20
    rows = drop_recurring_lines(docs_of(spark, texts)).collect()
    for r in rows:
        if r.doc_id < 15:
            assert r.n_dropped == 1 and "our site" not in r.text and len(r.text.split("\n")) == 2
        else:
            assert r.text == texts[r.doc_id] and r.n_dropped == 0


def test_blocks_of_boilerplate_go_and_edited_copies_stay(spark):
    block = [prose(i, 12) for i in range(600, 604)]
    pages = ["\n".join([*block, prose(i, 40), prose(i + 50, 40)]) for i in range(15)]
    pages.append("\n".join([*block, prose(90, 15)]))  # mostly boilerplate
    rng, copies = random.Random(4), []
    for i in range(300):
        words = [prose(j, 30).split() for j in range(700, 706)]
        for line in rng.sample(words, 2):
            line[rng.randrange(30)] = f"edit{prose(i + 800, 1)}"
        copies.append("\n".join(map(" ".join, words)))
    rows = {r.doc_id: r for r in drop_recurring_lines(docs_of(spark, pages + copies)).collect()}
    for i, page in enumerate(pages):
        assert rows[i].n_dropped == 4 and rows[i].text == "\n".join(page.split("\n")[4:])
    assert all(rows[i + 16].text == copy for i, copy in enumerate(copies))


def test_templates_generalise_fields():
    lines = ["user bob logged in now", "user eve logged in now", "user bob went far away"]
    assert parse_templates(lines) == ["user <*> logged in now"] * 2 + ["user bob went far away"]


def test_toxic_spans_on_held_out_documents(spark):
    # "grobble" and words that begin with "zwiff" stand for insults, made up for the test.
    def text(i, toxic):
        words = prose(i, 60).split()
        if toxic:
            words[30] = "grobble" if i % 2 else "zwiff" + prose(i + 7, 1)[:3]
        return " ".join(words)

    labelled = [(i, i % 5 < 2) for i in range(300)]
    model = train([text(*x) for x in labelled], [int(t) for _, t in labelled])
    held_out = [(i, i % 3 == 0) for i in range(1000, 1200)]
    rows = score_documents(docs_of(spark, [text(*x) for x in held_out]), model).collect()
    for r, (i, toxic) in zip(sorted(rows, key=lambda r: r.doc_id), held_out, strict=True):
        assert (r.score > 0.7) == toxic
        words = [text(i, toxic)[s.start : s.end] for s in r.spans]
        assert len(words) == toxic and all(w.startswith(("grobble", "zwiff")) for w in words)
