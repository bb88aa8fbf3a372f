"""Secret scan: patterns, confirmed by the structure of what they encode.

Three base patterns (assigned passwords and tokens, cloud access keys, long
hexadecimal runs) are always reported.  Long base64 and hexadecimal runs are
further decoded, and reported as keys or signed tokens only if the decoded
bytes have that structure: nested lengths that add up, a known key magic, or
a token header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from fernlake.llm.common import key_and_text, map_batches

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: A line break, plain or as an escape in a quoted string, and the indentation after it.
BREAK = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)(?:[\x20\t]|\\+t)*")
#: A base64 run, also over the lines of an armoured block; the letter of an escape is not part of it.
ENCODED = re.compile(r"(?:(?<![A-Za-z0-9+/])(?!(?<=\\)[nrt])|(?<=\\[nrt]))[A-Za-z0-9+/]{32,}"
                     rf"(?:{BREAK.pattern}[A-Za-z0-9+/]+)*={{0,2}}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{48,}")
SSH_MAGIC = b"openssh-key-v1\0"
#: A DER sequence that starts with a version number of 0 or 1.
DER_START = re.compile(rb"\x30(?:[\x00-\x7f]|\x81.|\x82..|\x83...|\x84....)\x02\x01[\x00\x01]", re.DOTALL)

#: Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "key", "signed")


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, content start and content end of the DER element at ``at``, if it fits before ``end``."""
    if at + 2 > end:
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length & 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or start + size > end:
            return None
        length, start = int.from_bytes(data[start:start + size], "big"), start + size
    return (tag, start, start + length) if start + length <= end else None


def _elements(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """The DER elements that fill the bytes from ``at`` to ``end``, or None if they do not fit exactly."""
    found = []
    while at < end:
        element = _element(data, at, end)
        if not element:
            return None
        found.append(element)
        at = element[2]
    return found


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are a DER private key: one sequence of exactly nested elements.

    It starts with a version of 0 or 1 and goes on with an integer (RSA, DSA),
    an algorithm sequence (PKCS 8) or a byte string (elliptic curve).  Network
    management messages also start with a version and a byte string, but then
    comes a request that begins with its number, not with a curve or point.
    """
    outer = _element(data, 0, len(data))
    inner = _elements(data, *outer[1:]) if outer and outer[0] == 0x30 else None
    if not inner or len(inner) < 2:
        return False
    (tag, start, end), (second, _, _), *rest = inner
    if tag != 0x02 or end - start != 1 or data[start] > 1:
        return False
    request = any(tag >= 0xA0 and data[start:start + 1] == b"\x02" for tag, start, _ in rest)
    return second in (0x02, 0x30) or second == 0x04 and not request


def is_ssh_key(data: bytes) -> bool:
    """Whether the bytes are an OpenSSH private key: its magic and length-prefixed fields."""
    if not data.startswith(SSH_MAGIC):
        return False
    at = len(SSH_MAGIC)
    for _ in range(3):
        size = int.from_bytes(data[at:at + 4], "big")
        at += 4 + size
        if at > len(data):
            return False
    return True


def is_key(data: bytes) -> bool:
    return is_der_key(data) or is_ssh_key(data)


def decoded(run: str) -> bytes:
    """The bytes of a base64 run; trailing characters that cannot be decoded are left off."""
    run = re.sub(r"[\r\n=]", "", run).replace("-", "+").replace("_", "/")
    run = run[:len(run) - (len(run) % 4 == 1)]
    return base64.b64decode(run + "=" * (-len(run) % 4))


def encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the private keys in base64; a key may start on any line of a run and ends with its last byte's line."""
    for run in ENCODED.finditer(text):
        breaks = [b.span() for b in BREAK.finditer(text, *run.span())]
        lines = list(zip([run.start(), *(b for _, b in breaks)], [*(a for a, _ in breaks), run.end()]))
        first = 0
        while first < len(lines):
            start, end = lines[first]
            head, last = decoded(text[start:min(end, start + 32)]), first
            if DER_START.match(head):
                size = int.from_bytes(head[2:2 + (head[1] & 0x7F)], "big") + 2 + (head[1] & 0x7F) \
                    if head[1] & 0x80 else head[1] + 2
                missing = (8 * size + 5) // 6 - (end - start)
                while missing > 0 and last + 1 < len(lines):
                    last += 1
                    missing -= lines[last][1] - lines[last][0]
            elif head.startswith(SSH_MAGIC):
                last = len(lines) - 1
            else:
                first += 1
                continue
            if is_key(decoded("".join(text[a:b] for a, b in lines[first:last + 1]))):
                yield start, lines[last][1]
                first = last
            first += 1


def is_token_header(part: str) -> bool:
    """Whether the first part of a signed token is a JSON object that names an algorithm."""
    try:
        header = json.loads(decoded(part))
    except (ValueError, binascii.Error, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` in code points, ordered by start, then kind."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans += [("key", *span) for span in encoded_keys(text)]
    spans += [("key", *m.span()) for m in HEX_KEY.finditer(text)
              if len(m[0]) % 2 == 0 and is_key(bytes.fromhex(m[0]))]
    spans += [("signed", *m.span()) for m in SIGNED.finditer(text) if is_token_header(m[1])]
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str) -> str:
    """The text with every secret span, overlapping ones together, replaced by ``[secret]``."""
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def scan_secrets(df: DataFrame, key: str, text: str) -> DataFrame:
    """The secrets of every whole text.

    Returns ``(key, n_assign, n_access, n_hex, base_sha256, spans)``, one row
    per input row.  ``spans`` lists ``kind:start:end`` in code points;
    ``base_sha256`` is the digest of that list for the three base kinds.  A
    null or empty text has no secrets.
    """
    def scan():
        def apply(batch: pa.RecordBatch) -> dict:
            out = {"key": batch.column("key"), "n_assign": [], "n_access": [], "n_hex": [],
                   "base_sha256": [], "spans": []}
            for t in batch.column("text").to_pylist():
                spans = find_secrets(t or "")
                for kind in KINDS[:3]:
                    out[f"n_{kind}"].append(sum(s[0] == kind for s in spans))
                base = _listed([s for s in spans if s[0] in KINDS[:3]])
                out["base_sha256"].append(hashlib.sha256(base.encode()).hexdigest())
                out["spans"].append(_listed(spans))
            return out
        return apply

    rows = key_and_text(df, key, text)
    schema = (f"key {rows.schema['key'].dataType.simpleString()}, n_assign long, n_access long, "
              "n_hex long, base_sha256 string, spans string")
    return map_batches(rows, schema, scan).withColumnRenamed("key", key)


def redact_secrets(df: DataFrame, text: str, length: str | None = None) -> DataFrame:
    """``df`` with the secrets in its text column blanked out; null texts stay null.

    ``length`` names a column that counts the text's characters; it is set
    anew where the text changed.
    """
    at = df.columns.index(text)
    count_at = df.columns.index(length) if length else None

    def clean(batches):
        for batch in batches:
            before = batch.column(at).to_pylist()
            texts = [t and redact(t) for t in before]
            if count_at is not None:
                sizes = [n if a == b else len(b)
                         for n, a, b in zip(batch.column(count_at).to_pylist(), before, texts)]
                field = batch.schema.field(count_at)
                batch = batch.set_column(count_at, field, pa.array(sizes, field.type))
            field = batch.schema.field(at)
            yield batch.set_column(at, field, pa.array(texts, field.type))

    return df.mapInArrow(clean, df.schema)
