"""Secret scan: find credentials in whole texts.

A keyword automaton runs over each text once; the anchored pattern of a kind
is tried only where one of its keywords stands. Tokens whose format embeds a
checksum are reported only if it is right. Long hexadecimal runs have no
keyword, so their own pattern finds them.
"""

from __future__ import annotations

import re
import string
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "github", "npm", "private_key")
SPANS = "array<struct<kind: string, start: int, end: int>>"

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
GITHUB = re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])")
NPM = re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])")
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )*PRIVATE KEY-----")

KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
    "private_key": ("-----begin ",),
}
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def checksum_holds(token: str) -> bool:
    """Whether the last six characters are the CRC-32 of the thirty before them, in base 62."""
    body, given = token[-36:-6], token[-6:]
    value, digits = zlib.crc32(body.encode()), ""
    for _ in given:
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == given


# Pattern of each kind that has keywords, and what a match must meet besides.
RULES = {
    "assign": (ASSIGN, lambda m: len(m[1]) >= 6),
    "access": (ACCESS, lambda m: len(m[0]) >= 20),
    "github": (GITHUB, lambda m: checksum_holds(m[0])),
    "npm": (NPM, lambda m: checksum_holds(m[0])),
    "private_key": (PRIVATE_KEY, lambda m: True),
}


@cache
def automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for kind, keywords in KEYWORDS.items():
        for word in keywords:
            words.add_word(word, (kind, len(word)))
    words.make_automaton()
    return words


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then in the order of KINDS.

    Positions count code points, ends are exclusive. Matches of one kind never
    overlap: the leftmost goes first, and one that is then rejected still uses
    up its characters.
    """
    # bytes.lower() changes A-Z alone, so every position stays what it was.
    plain = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    found = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    free = dict.fromkeys(RULES, 0)
    for last, (kind, size) in automaton().iter(plain):
        start = last - size + 1
        if start < free[kind]:
            continue
        pattern, holds = RULES[kind]
        if match := pattern.match(text, start):
            free[kind] = match.end()
            if holds(match):
                found.append((kind, start, match.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, mark: str = "[SECRET]") -> str:
    """The text with each secret, or group of overlapping ones, replaced by a mark."""
    pieces, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            pieces += [text[at:start], mark]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def secret_spans(text: Column) -> Column:
    """All secrets of each text as an array of (kind, start, end); empty for a null or empty text."""
    def spans(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t or "")] for t in texts.to_pylist()]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(rows, kind)

    return F.arrow_udf(spans, SPANS)(text)


def without_secrets(text: Column) -> Column:
    """Each text with its secrets masked; null stays null."""
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else redact(t) for t in texts.to_pylist()], pa.string())

    return F.arrow_udf(masked, "string")(text)
