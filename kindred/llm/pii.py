"""Personal data in text, found by expanding from anchors.

An Aho-Corasick automaton finds the few places where personal data can begin or
must hold a sign: at-signs, plus signs, digits, URL schemes and identifier cues.
From each anchor a small deterministic parser reads outwards, checks the boundaries
and validates what it read (number ranges, digit counts, check digits). Text
without anchors is passed over at the speed of the automaton.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with equal starts are listed. The first four
#: are found wherever their form occurs, and so are IBANs, which have check digits; the others need a cue.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban", "account", "secret")

#: Words that announce an account or identity number, and those that announce a secret.
ACCOUNT_CUES = ("account", "acct", "konto", "compte", "cuenta", "passport", "ssn", "iban")
SECRET_CUES = ("token", "password", "passwd", "secret", "api_key", "apikey")

DIGITS = re.compile(r"[0-9]+")
LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/@:]+:[^\s/@]+)@")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
ACCOUNT = re.compile(r"[A-Za-z.]{0,6}(?: (?:no|nr|number|nummer))?[.:#=\s]{1,4}([0-9](?:[ -]?[0-9]){5,19})(?![0-9])", re.I)
SECRET = re.compile(r"""\s{0,3}[:=]\s{0,3}["']?([A-Za-z0-9_+/=-]{12,})""")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def iban_valid(text: str) -> bool:
    compact = text.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def iban_end(text: str, start: int) -> int | None:
    """Where the longest valid IBAN from ``start`` ends; words after it can look like more of its groups."""
    m = IBAN.match(text, start)
    while m and not iban_valid(m[0]):
        m = IBAN.match(text, start, max(start, text.rfind(" ", start, m.end())))
    return m and m.end()


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign in ("@", "+", *"0123456789"):
        automaton.add_word(sign, (sign if sign in "@+" else "digit", 1))
    automaton.add_word("://", ("scheme", 3))
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for form in {cue, cue.capitalize(), cue.upper()}:
                automaton.add_word(form, (kind, len(form)))
    automaton.make_automaton()
    return automaton


def local_start(text: str, least: int, at: int) -> int:
    """Where the local part before an at-sign begins, not before ``least``."""
    width = 64
    while True:
        low = max(least, at - width)
        begin = low + len(text[low:at].rstrip(LOCAL_CHARS))
        if begin > low or low == least:
            return begin
        width *= 4


def find_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of all personal data; kinds are indices into ``KINDS``.

    Spans of one kind never overlap: the leftmost is taken first, and text that has
    the form but fails the check is passed over whole, except that an IBAN can begin
    at any word of it.
    """
    spans: list[Span] = []
    free = [0] * len(KINDS)
    cue_end = 0

    def take(kind: int, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            spans.append((start, kind, end))

    for last, (anchor, length) in anchors().iter(text):
        start, after = last + 1 - length, last + 1
        if anchor == "digit":
            if start >= free[1]:
                if m := IP.match(text, start):
                    take(1, start, m.end(), all(len(x) <= 3 and int(x or 0) <= 255 for x in (g.lstrip("0") for g in m.groups())))
                else:  # the rest of these digits begins no address either
                    free[1] = DIGITS.match(text, start).end()
            if start >= free[2] and (m := CARD.match(text, start)):
                digits = m[0].replace(" ", "").replace("-", "")
                take(2, start, m.end(), 14 <= len(digits) <= 19 and luhn(digits))
            begin = start - 2
            if begin >= free[5] and text[start - 1] in CAPITALS and (begin in (0, cue_end) or text[begin - 1] not in CAPITALS + "0123456789"):
                if end := iban_end(text, begin):
                    take(5, begin, end)
        elif anchor == "@":
            if m := DOMAIN.match(text, after):
                begin = local_start(text, free[0], start)
                if begin < start:
                    take(0, begin, m.end())
        elif anchor == "+":
            if start >= free[3] and (m := PHONE.match(text, start)):
                take(3, start, m.end(), 10 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif anchor == "scheme":
            if m := LOGIN.match(text, start):
                take(4, m.start(1), m.end(1))
        elif anchor == "account":
            if (m := ACCOUNT.match(text, after)) and m.start(1) >= free[6]:
                take(6, m.start(1), m.end(1))
            cue_end = after
        elif (m := SECRET.match(text, after)) and m.start(1) >= free[7]:
            take(7, m.start(1), m.end(1))
    return sorted(spans)


def spans(text: Column) -> Column:
    """``array<struct<kind, start, end>>`` of the personal data in a text column.

    Offsets count code points, the end is exclusive. Spans are ordered by start,
    then by kind. NULL and empty texts give an empty array.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def found(texts: pa.Array) -> pa.Array:
        rows, offsets = [], [0]
        for text in texts:
            rows.extend(find_spans(text.as_py() or ""))
            offsets.append(len(rows))
        kinds = pa.array([KINDS[k] for _, k, _ in rows], pa.string())
        starts, ends = (pa.array([r[i] for r in rows], pa.int32()) for i in (0, 2))
        values = pa.StructArray.from_arrays([kinds, starts, ends], names=["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return found(text)


def masked(text: str, kinds: frozenset[str] | None = None) -> str:
    """The text with each span replaced by its kind in brackets; overlaps are joined."""
    parts, at = [], 0
    for start, kind, end in find_spans(text):
        if kinds and KINDS[kind] not in kinds:
            continue
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if at else text


def mask(docs: DataFrame, text_col: str = "text", kinds: Iterable[str] | None = None) -> DataFrame:
    """The same rows and columns with personal data in the text replaced by ``[kind]``.

    NULL stays NULL. Other columns, whatever their names, are untouched.
    """
    chosen = frozenset(kinds) if kinds is not None else None

    @F.arrow_udf("string")
    def without(texts: pa.Array) -> pa.Array:
        return pa.array([None if (s := t.as_py()) is None else masked(s, chosen) for t in texts], pa.string())

    return docs.withColumn(text_col, without(docs[text_col]))
