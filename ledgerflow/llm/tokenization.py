"""Byte-level BPE encoding and decoding with a local rank file.

Long texts are cut before white space that follows a letter or a digit.  The
split pattern never joins such a character with what follows, so the pieces
encode to the same ids as the whole text, and no call has to hold more than
one piece.  Ids are packed as little-endian unsigned 32-bit integers, the
layout that training loaders map into memory; decoding returns raw bytes, as
an id may hold part of a character.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.documents import map_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = 100_000
_SAFE = re.compile(r"(?<=[^\W_])[ \n]")


def rank_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file: base64 bytes and a rank in each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE):
    """The text in parts of about ``size`` characters, cut at safe places
    only; a text without one stays whole."""
    at = 0
    while len(text) - at > size and (cut := _SAFE.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def encode_text(encoding: tiktoken.Encoding, text: str, size: int = PIECE) -> bytes:
    return b"".join(np.asarray(encoding.encode_ordinary(part), "<u4").tobytes() for part in pieces(text, size))


def decode_ids(encoding: tiktoken.Encoding, ids: bytes) -> bytes:
    return encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


def encode_documents(docs: DataFrame, path: str, check: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the packed ``ids`` of every whole text.
    With ``check``, ``intact`` tells whether decoding gives the text again.
    Null and empty texts have no ids.  Bytes that are not valid UTF-8 become
    the replacement character."""
    def make():
        encoding = load_encoding(path)

        def encode(text: bytes) -> tuple:
            ids = encode_text(encoding, text.decode("utf-8", "replace"))
            return (ids, decode_ids(encoding, ids) == text) if check else (ids,)
        return encode

    encoded = map_texts(docs, make, "ids binary, intact boolean" if check else "ids binary")
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), *encoded.columns[1:])


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id``, the packed ``ids`` and their ``content`` as raw bytes."""
    def make():
        encoding = load_encoding(path)
        return lambda ids: (ids, decode_ids(encoding, ids))

    return map_texts(encoded, make, "ids binary, content binary", text="ids")
