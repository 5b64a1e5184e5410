"""Secrets in text: fixed patterns, and literals assigned to sensitive names.

Three patterns find assignments to known names, cloud access keys and long hex
strings. A lexer then cuts source and configuration text into strings (with prefixes,
triple quotes and escapes), names, signs and line ends, and reads from them which
name gets which value: ``name = "x"``, ``name: type = "x"``, ``"name": "x"``,
``name => 'x'``, ``config["name"] = "x"``, ``name: x``. A value may be several
strings joined, stand on the next line or be another name. Names passed on are followed in
either order of definition. Every literal is scored by the most sensitive name it
reaches and by how random it looks; literals inside a span of a fixed pattern add
nothing and are left out.

Spans are ``kind:start:end`` in code points, end exclusive. Defined results:
null and empty texts have no spans; repeated rows each return a row; texts are
scanned whole whatever their length.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")
ASSIGN_VALUE_LENGTH, ACCESS_LENGTH = 6, 20

# Parts of names that hold secrets, with the score each one gives its literal.
SENSITIVE = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 2, "secret": 3, "token": 2, "apikey": 3,
             "privatekey": 3, "accesskey": 3, "credential": 2, "auth": 1, "signature": 1, "key": 1}
_STEMS = ("pass", "pwd", "secret", "token", "key", "cred", "auth", "sign")
_LEXER = re.compile(
    r"""(?P<string>(?<![\w'"])[bBfFrRuU]{0,2}(?:"{3}(?P<a>(?:[^"\\]|\\.|"(?!""))*+)"{3}|'{3}(?P<b>(?:[^'\\]|\\.|'(?!''))*+)'{3}"""
    r"""|"(?P<c>(?:[^"\\\n]|\\.)*+)"|'(?P<d>(?:[^'\\\n]|\\.)*+)'))"""
    r"""|(?P<name>[A-Za-z_$][\w.$-]*+)|(?P<sign>:=|=>|==|!=|<=|>=|::|[=:\[\](){},;+|?!<>&])"""
    r"""|(?P<end>\n)|(?P<bare>[^\s"'\[\](){},;:=<>|&!?]++)""", re.ASCII | re.S)
_BARE = re.compile(r"""[^\s"',;(){}\[\]<>]+""")
_ASSIGNS = frozenset(("=", ":=", "=>", ":"))
_TYPE_SIGNS = frozenset(("[", "]", "<", ">", "|", "&", "?", "!", "::", ","))
MOST_TYPE_TOKENS = 24
MIN_SCORE = 4.0

Span = tuple[int, int, int]


def _order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], s[0], s[2]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{start}:{end}" for k, start, end in spans)


def pattern_spans(text: str, lowered: str) -> list[Span]:
    found: list[Span] = []
    if any(stem in lowered for stem in ("passw", "secret", "token", "api")):
        found += [(0, m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_VALUE_LENGTH]
    if "AKIA" in text:
        found += [(1, m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= ACCESS_LENGTH]
    found += [(2, m.start(), m.end()) for m in HEX.finditer(text)]
    return _order(found)


def name_score(name: str) -> int:
    plain = re.sub(r"[^a-z]", "", name.lower())
    return max((weight for part, weight in SENSITIVE.items() if part in plain), default=0)


def literal_score(value: str) -> float:
    """Bits per character, with less for short literals and for plain words."""
    if len(value) < 6 or re.search(r"\s", value):
        return 0.0
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return bits if re.search(r"[^A-Za-z]", value) else bits / 2


class Token(NamedTuple):
    kind: str
    text: str
    start: int
    end: int


def lexed(text: str) -> list[Token]:
    """Strings without their quotes, names, signs, line ends and bare values such as numbers."""
    found = []
    for m in _LEXER.finditer(text):
        kind = m.lastgroup
        part = next(g for g in "abcd" if m[g] is not None) if kind == "string" else kind
        found.append(Token(kind, m[part], m.start(part), m.end(part)))
    return found


def assignments(text: str) -> Iterator[tuple[str, list[Token]]]:
    """Every name that is given a value, with the strings or the one name or bare value that make it up."""
    tokens, done = lexed(text), 0
    n = len(tokens)

    def sign(at: int, *signs: str) -> bool:
        return at < n and tokens[at].kind == "sign" and tokens[at].text in signs

    for k, t in enumerate(tokens):
        if t.kind not in ("name", "string") or k + 1 >= n or t.start < done and t.end != done:
            continue
        at = k + 1
        if t.kind == "string" and sign(at, "]") and sign(k - 1, "["):
            at += 1  # config["name"] = ...
        if sign(at, "?", "!") and sign(at + 1, ":"):
            at += 1
        if not (at < n and tokens[at].kind == "sign" and tokens[at].text in _ASSIGNS):
            continue
        if tokens[at].text == ":":
            # A declared type may stand between the name and its value.
            until = at + 1
            while until < min(n, at + MOST_TYPE_TOKENS) and (
                    tokens[until].kind in ("name", "bare") or tokens[until].kind == "sign" and tokens[until].text in _TYPE_SIGNS):
                until += 1
            if until > at + 1 and sign(until, "="):
                at = until
        carries_on = tokens[at].text != ":"
        at += 1
        while carries_on and at < n and (tokens[at].kind == "end" or sign(at, "(") or tokens[at].text == "\\"):
            at += 1
        value = []
        while at < n and tokens[at].kind == "string":
            value.append(tokens[at])
            at += 1
            while sign(at, "+") or value and carries_on and at + 1 < n and tokens[at].kind == "end" and (
                    tokens[at + 1].kind == "string" and not sign(at + 2, *_ASSIGNS, "]") or sign(at + 1, "+")):
                at += 1
        if not value and at < n and tokens[at].kind in ("name", "bare"):
            # A value without quotes goes on to the next space, as in name: aB3/x+9=
            first = tokens[at]
            whole = _BARE.match(text, first.start)
            value = [first if whole.end() == first.end else Token("bare", whole[0], *whole.span())]
        if value:
            done = value[-1].end
            yield t.text, value


def literal_spans(text: str) -> list[Span]:
    """Literals whose own name, or a name they are passed on to, is sensitive."""
    given = list(assignments(text))
    weights: dict[str, int] = {}
    for name, _ in given:
        weights[name] = name_score(name)
    passed_on = [(name, value[0].text) for name, value in given if value[0].kind == "name" and value[0].text in weights]
    changed = True
    while changed:  # each round raises a weight, of which there are few
        changed = False
        for name, source in passed_on:
            if weights[name] > weights[source]:
                weights[source], changed = weights[name], True
    found = set()
    for name, value in given:
        if not weights[name] or value[0].kind == "name" and value[0].text in weights:
            continue
        score = literal_score("".join(v.text for v in value))
        if score and weights[name] + score >= MIN_SCORE:
            found.update((3, v.start, v.end) for v in value if v.end > v.start)
    return sorted(found)


def secret_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """The spans of the fixed patterns, and all spans, each in text order."""
    if not text:
        return [], []
    lowered = text.lower()
    base = pattern_spans(text, lowered)
    if any(stem in lowered for stem in _STEMS) and ("=" in text or ":" in text):
        more = [s for s in literal_spans(text) if not any(lo <= s[1] and s[2] <= hi for _, lo, hi in base)]
        return base, _order(base + more)
    return base, base


def find_secrets(documents: DataFrame) -> DataFrame:
    """Counts by pattern, a digest of the pattern spans and all spans, for every document."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                base, spans = secret_spans(text)
                counts = Counter(k for k, _, _ in base)
                rows.append((counts[0], counts[1], counts[2],
                             hashlib.sha256(written(base).encode()).hexdigest(), written(spans)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def masked(text: str | None, mask: str = "[secret]") -> str | None:
    """The text with every found secret replaced; overlapping spans become one mask."""
    _, spans = secret_spans(text)
    if not spans:
        return text
    parts, done = [], 0
    start, end = spans[0][1:]
    for _, lo, hi in [*spans[1:], (0, len(text) + 1, 0)]:
        if lo <= end:
            end = max(end, hi)
            continue
        parts += [text[done:start], mask]
        done, start, end = end, lo, hi
    return "".join([*parts, text[done:]])


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The same documents and columns with secrets masked in ``text``."""
    place = documents.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([masked(t) for t in batch.column(place).to_pylist()], batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(
                [texts if i == place else c for i, c in enumerate(batch.columns)], schema=batch.schema)

    return documents.mapInArrow(clean, documents.schema)
