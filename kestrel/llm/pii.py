"""Find personal data by anchors that an Aho-Corasick automaton locates in one pass.

Anchors are at-signs, plus signs before a digit, digits, schemes (``://``) and identifier cues such
as ``password`` or ``iban``.  At each anchor a local parser expands to the boundaries of what may
stand there and checks it.  Kinds, in the order in which spans are listed:

- email: local part, ``@`` and a host of two labels or more
- ip: four numbers of at most 255 joined by dots
- card: 16 to 19 digits, single spaces or hyphens between them, with a right check digit
- phone: ``+`` and 8 to 15 digits with spaces, dots, hyphens and brackets
- login: ``user:password`` in front of a URL's host
- account: the value behind an identifier cue and ``=``, ``:`` or ``#``, if it holds a digit
- key: cloud access keys

Within a kind, spans are leftmost and do not overlap; a stretch that fails its check is passed over
as a whole.  Offsets count characters (code points), the end is exclusive.

Nulls and edge cases: null and empty texts have no spans; whole texts are read whatever their
length; every row is handled by itself, so repeated rows give repeated results and an empty table
gives an empty one.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "login", "account", "key")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"
CUES = ("account", "acct", "api_key", "apikey", "iban", "passport", "passwd", "password", "secret", "ssn", "token")

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@)")
_VALUE = re.compile(r"""\s{0,3}[:=#]\s{0,3}["']?([A-Za-z0-9][A-Za-z0-9_./+-]{5,})""")
_KEY = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")

Span = tuple[str, int, int]


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    automaton.add_word("@", ("at", 1))
    automaton.add_word("://", ("scheme", 3))
    automaton.add_word("AKIA", ("key", 4))
    for digit in string.digits:
        automaton.add_word(digit, ("digit", 1))
        automaton.add_word(f"+{digit}", ("plus", 2))
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(form, ("cue", len(form)))
    automaton.make_automaton()
    return automaton


_ANCHORS = _automaton()


def has_check_digit(digits: str) -> bool:
    """Whether the last digit completes the Luhn sum of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _addresses(chain: str, start: int) -> Iterator[Span]:
    """Groups of four numbers in a dotted chain; a group with a number over 255 is passed over."""
    parts = chain.split(".")
    for i in range(0, len(parts) - 3, 4):
        four = parts[i : i + 4]
        length = sum(map(len, four)) + 3
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
            yield "ip", start, start + length
        start += length + 1


def find_spans(text: str | None) -> list[Span]:
    """Spans (kind, start, end) of one text, by kind and start."""
    found: list[Span] = []
    passed = dict.fromkeys(KINDS, 0)  # where each kind may start again
    if not text:
        return found
    for last, (anchor, length) in _ANCHORS.iter(text):
        at = last - length + 1
        if anchor == "at":
            host = _HOST.match(text, at + 1)
            start = at
            while host and start > passed["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                found.append(("email", start, host.end()))
                passed["email"] = host.end()
        elif anchor == "digit":
            if at >= passed["ip"]:
                chain = _DOTTED.match(text, at)
                found += _addresses(chain[0], at)
                passed["ip"] = chain.end()
            if at >= passed["card"] and (card := _CARD.match(text, at)):
                digits = card[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and has_check_digit(digits):
                    found.append(("card", *card.span()))
                passed["card"] = card.end()
        elif anchor == "plus":
            phone = _PHONE.match(text, at)
            if phone and 8 <= sum(c in string.digits for c in phone[0]) <= 15:
                found.append(("phone", *phone.span()))
        elif anchor == "scheme":
            if login := _LOGIN.match(text, at + 3):
                found.append(("login", *login.span()))
        elif anchor == "key":
            if (key := _KEY.match(text, at)) and not text[at - 1 : at].isalnum():
                found.append(("key", *key.span()))
        elif not text[at - 1 : at].isalnum() and at >= passed["account"]:
            value = _VALUE.match(text, last + 1)
            if value and any(c in string.digits for c in value[1]):
                found.append(("account", *value.span(1)))
                passed["account"] = value.end(1)
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str | None) -> str | None:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    spans = sorted(find_spans(text), key=lambda s: (s[1], -s[2]))
    if not spans:
        return text
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def personal_data(text: Column) -> Column:
    """All spans of a text column, as an array of (kind, start, end)."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end")
        return pa.array([[dict(zip(names, s)) for s in find_spans(t.as_py())] for t in texts], pa.list_(span))

    return spans(text)


def redacted(text: Column) -> Column:
    """A text column with its personal data replaced by placeholders."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py()) for t in texts], pa.string())

    return replace(text)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
