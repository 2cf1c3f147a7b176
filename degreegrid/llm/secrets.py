"""Secrets in text, with structural confirmation of encoded candidates.

Plain patterns find assignments of passwords and tokens, cloud access keys and
long hex strings. On top of these, candidates that look like base64 or hex are
decoded, and reported under a kind of their own only when what they hold parses:
a signed token whose header names an algorithm, a key in nested tag-length-value
form whose lengths all add up, or a framed key in OpenSSH wire format.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
ANY_HEX = re.compile(r"[0-9A-Fa-f]{24,}")
UPPER_HEX = re.compile(r"[0-9A-F]{24,}")
# In JSON and environment strings, line breaks (and at times slashes) are escaped.
ARMOURED = re.compile(r"-----BEGIN ([A-Z0-9 ]*KEY)-----((?:[A-Za-z0-9+/=\s]++|\\++[nr/])++)-----END \1-----")
# Base64 of a sequence tag with its length, or of the OpenSSH key magic.
ENCODED = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nr]))(?:MI[A-P]|M[B-H]|b3BlbnNzaC1rZXkt)[A-Za-z0-9+/]{28,}={0,2}")
KINDS = ("assign", "access", "hex", "signed_token", "private_key", "encoded_key", "hex_key")
OPENSSH_MAGIC = b"openssh-key-v1\0"


def _decode64(text: str) -> bytes:
    clean = re.sub(r"\s+|\\+[nr]?", "", text).replace("-", "+").replace("_", "/").rstrip("=")
    try:
        return base64.b64decode(clean + "=" * (-len(clean) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag-length-value elements that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def is_key(data: bytes) -> bool:
    """True for a private key's encoding whose outer and nested lengths are all consistent.

    Private keys open with a short version number or, when encrypted, hold a
    cipher's parameters and a string of bytes. Public keys and certificates do neither.
    """
    if data.startswith(OPENSSH_MAGIC):
        size = int.from_bytes(data[15:19], "big")
        return len(data) >= 19 + size and data[19 : 19 + size].isascii()
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _elements(outer[0][1])
    if not inner or len(inner) < 2:
        return False
    versioned = inner[0][0] == 0x02 and len(inner[0][1]) == 1
    encrypted = [tag for tag, _ in inner] == [0x30, 0x04]
    if not (versioned or encrypted):
        return False
    return all(tag & 0x20 == 0 or _elements(value) is not None for tag, value in inner)


def is_signed_token(text: str) -> bool:
    """True when the first part is a JSON header that names its algorithm."""
    try:
        header = json.loads(_decode64(text.split(".", 1)[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start and then in the order of ``KINDS``."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    for m in HEX.finditer(text):
        spans.append(("hex", *m.span()))
    for m in ANY_HEX.finditer(text):
        # Next to a letter of the other case, a key is the run of its own case.
        runs = {m.span(), *(r.span() for case in (HEX, UPPER_HEX) for r in case.finditer(text, *m.span()))}
        spans += [("hex_key", a, b) for a, b in runs if (b - a) % 2 == 0 and is_key(bytes.fromhex(text[a:b]))]
    if "eyJ" in text:
        spans += [("signed_token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    if "-----BEGIN " in text:
        spans += [("private_key", *m.span()) for m in ARMOURED.finditer(text) if is_key(_decode64(m[2]))]
    spans += [("encoded_key", *m.span()) for m in ENCODED.finditer(text) if is_key(_decode64(m[0]))]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))



def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, the array of ``(kind, start, end)``, to every row; a null text has none.

    A column ``secrets`` that the input already has is replaced. Rows are scanned on
    their own, so repeated rows get equal results.
    """

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t or "")] for t in batch])

    return docs.withColumn("secrets", scan(F.col(text)))


def secret_digest(scanned: DataFrame) -> DataFrame:
    """Counts, the digest of the plain spans and all spans as text, from the ``secrets`` column."""

    def as_text(spans: F.Column) -> F.Column:
        part = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(part, ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return scanned.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(as_text(plain), 256).alias("base_sha256"), as_text(F.col("secrets")).alias("spans"),
    )
