"""Column expressions shared by the operators.

Each helper takes and returns :class:`pyspark.sql.Column` objects, so the
work stays inside Spark's generated code rather than in Python.
"""

from fernlake.functions.times import (
    local_date,
    local_text,
    parse_instant,
    utc_z_text,
    iso_offset_text,
)
from fernlake.functions.text import collapse_ws, excerpt, strip_ws, contains_folded, like_folded
from fernlake.functions.hashing import hmac_sha256_hex, pii_hash

__all__ = [
    "local_date", "local_text", "parse_instant", "utc_z_text", "iso_offset_text",
    "collapse_ws", "excerpt", "strip_ws", "contains_folded", "like_folded",
    "hmac_sha256_hex", "pii_hash",
]
