"""Find personal data and credentials in texts by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits,
URL schemes and words that announce an identifier. A small parser for each kind
then expands the anchor to the item's true boundaries and validates it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "account", "login", "secret")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"IBAN:? ?([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b")
_LOGIN = re.compile(r"://([^\s/:@]+:[^\s/:@]+)@")
_SECRET = re.compile(r"password=(\S+)|(AKIA[0-9A-Z]{16})\b")

SPANS = "array<struct<kind:string,start:int,end:int>>"


def luhn(digits: str) -> bool:
    """Whether a digit string passes the card number checksum."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def account_checksum(account: str) -> bool:
    """Whether an international bank account number leaves 1 when divided by 97."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor, kind in [
        ("@", "email"),
        ("+", "phone"),
        ("://", "login"),
        ("IBAN", "account"),
        ("password=", "secret"),
        ("AKIA", "secret"),
        *[(str(d), "number") for d in range(10)],
    ]:
        automaton.add_word(anchor, (kind, len(anchor)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every item in code points, end exclusive.

    Items of one kind never overlap: the leftmost match is taken, and the search
    goes on after it even when validation rejects it.
    """
    found: list[tuple[str, int, int]] = []
    after_email = after_address = after_card = 0

    for at, (kind, length) in _anchors().iter(text):
        begin = at - length + 1
        if kind == "number":
            if begin >= after_card and (m := _CARD.match(text, begin)):
                after_card = m.end()
                digits = re.sub("[ -]", "", m[0])
                if 14 <= len(digits) <= 19 and luhn(digits):
                    found.append(("card", *m.span()))
            if begin >= after_address:
                if m := _ADDRESS.match(text, begin):
                    after_address = m.end()
                    if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                        found.append(("ip", *m.span()))
                else:
                    after_address = _DIGITS.match(text, begin).end()
        elif kind == "email":
            start = begin
            while start > after_email and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < begin and (m := _DOMAIN.match(text, at + 1)):
                after_email = m.end()
                found.append(("email", start, m.end()))
        elif kind == "phone":
            if m := _PHONE.match(text, begin):
                if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found.append(("phone", *m.span()))
        elif kind == "account":
            if (m := _ACCOUNT.match(text, begin)) and account_checksum(m[1]):
                found.append(("account", *m.span(1)))
        elif kind == "login":
            if m := _LOGIN.match(text, begin):
                found.append(("login", *m.span(1)))
        elif m := _SECRET.match(text, begin):
            found.append(("secret", *m.span(m.lastindex)))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_personal_data(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    finder: Callable[[str], list[tuple[str, int, int]]] = find_spans,
) -> DataFrame:
    """``key_col`` and ``spans`` for every row of ``docs``, in one pass without a shuffle.

    Null and empty texts have no spans. Repeated rows give repeated results, and
    other columns are left out.
    """
    rows = docs.select(F.col(f"`{key_col}`").alias("key"), F.col(f"`{text_col}`").alias("text"))
    key = rows.schema["key"].dataType.simpleString()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [dict(zip(("kind", "start", "end"), s, strict=True)) for s in finder(t)]
                if t
                else []
                for t in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(spans, span)], ["key", "spans"]
            )

    return rows.mapInArrow(scan, f"key {key}, spans {SPANS}").withColumnRenamed("key", key_col)


def span_list(spans: str, kinds: tuple[str, ...] = KINDS):
    """A column of ``kind:start:end`` items, comma-joined, of the given kinds."""
    return F.array_join(
        F.transform(
            F.filter(spans, lambda s: s.kind.isin(*kinds)),
            lambda s: F.concat_ws(":", s.kind, s.start, s.end),
        ),
        ",",
    )
