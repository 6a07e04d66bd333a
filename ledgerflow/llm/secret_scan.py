"""Secret scan: keyword automaton, anchored expressions, checksums.

An Aho-Corasick automaton finds the places where a secret can start; an
expression is tried only there, anchored at the hit, so a text without
keywords costs one pass of the automaton.  Kinds of spans:

* ``assign``: a value of 8 or more characters given to a name such as
  ``password`` or ``api_key``;
* ``access``: an access key id, ``AKIA`` and capitals or digits, 16 or more
  characters;
* ``hex``: 32 or more lower-case hexadecimal digits;
* ``checked``: an access token (``ghp_`` and similar) whose last six digits
  are the checksum of those before; one with a wrong checksum is dropped.

Spans of one kind never overlap; a match that is too short is dropped, but
still takes its characters, as a scan of the whole text would have it.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from ledgerflow.llm.documents import map_texts

BASE = ("assign", "access", "hex")
KINDS = (*BASE, "checked")
ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
CHECKED = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_CHECKED = re.compile(r"[a-z]{3}_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_HEX_TO_ONE = bytes(0 if chr(i) in "0123456789abcdef" else 1 for i in range(256))
_LONG_HEX = b"\0" * 32


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in (("assign", ASSIGNED), ("access", ("akia",)), ("checked", CHECKED)):
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum(body: str) -> str:
    """CRC-32 of the body in six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return digits


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans as (kind, start, end) in code points, by start and then in
    the order of ``KINDS``."""
    raw = text.encode("utf-8", "surrogatepass")
    # Only A-Z change case, so places in both texts agree.
    lowered = raw.lower().decode("utf-8", "surrogatepass")
    spans, ends = [], {"assign": 0, "access": 0, "checked": 0}
    for last, (kind, length) in _automaton().iter(lowered):
        start = last - length + 1
        if start < ends[kind]:
            continue
        if kind == "assign" and (match := _ASSIGN.match(text, start)):
            valid = len(match[1]) >= 8
        elif kind == "access" and (match := _ACCESS.match(text, start)):
            valid = len(match[0]) >= 16
        elif kind == "checked" and (match := _CHECKED.match(text, start)):
            valid = checksum(match[1]) == match[2]
        else:
            continue
        ends[kind] = match.end()
        if valid:
            spans.append((kind, start, match.end()))
    folded = raw.translate(_HEX_TO_ONE)
    at = folded.find(_LONG_HEX)
    if at >= 0:
        plain, place, seen = len(raw) == len(text), 0, 0
        while at >= 0:
            end = folded.find(b"\1", at)
            end = len(folded) if end < 0 else end
            if not plain:
                place, seen = place + len(raw[seen:at].decode("utf-8", "surrogatepass")), at
            start = at if plain else place
            spans.append(("hex", start, _HEX.match(text, start).end()))
            at = folded.find(_LONG_HEX, end)
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def scan_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``secrets``, an array of (kind, start, end); empty
    for null or empty text."""
    def make():
        return lambda text: ([{"kind": kind, "start": start, "end": end} for kind, start, end
                              in find_secrets(text.decode("utf-8", "replace"))],)

    return map_texts(docs, make, "secrets array<struct<kind: string, start: int, end: int>>")
