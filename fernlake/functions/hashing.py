"""Keyed hashing of personal data as native column expressions.

HMAC-SHA256 (RFC 2104) is ``H((K ^ opad) || H((K ^ ipad) || m))``.  The
padded keys are computed once on the driver and enter the plan as binary
literals, so hashing runs in generated code with no Python UDF.  Note that
the padded key is visible in query plans and event logs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from fernlake.functions.text import strip_ws

_BLOCK = 64


def _padded_keys(salt: str) -> tuple[bytes, bytes]:
    if not salt:
        raise ValueError("the hashing salt must not be empty")
    key = salt.encode("utf-8")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    inner = bytes(b ^ 0x36 for b in key)
    outer = bytes(b ^ 0x5C for b in key)
    return inner, outer


def hmac_sha256_hex(value: Column, salt: str) -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 bytes of ``value``; null stays null."""
    inner, outer = _padded_keys(salt)
    inner_digest = F.unhex(F.sha2(F.concat(F.lit(inner), F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer), inner_digest), 256)


def pii_hash(value: Column, salt: str) -> Column:
    """Hash of the stripped, lower-cased value, so case and padding do not matter."""
    return hmac_sha256_hex(F.lower(strip_ws(value)), salt)
