"""HMAC-based tokenization of sensitive values."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, sha2, unhex

# The SHA-256 block size, and the inner and outer padding bytes (ipad, opad) from RFC 2104.
_BLOCK_BYTES = 64
_HMAC_PAD_BYTES = (0x36, 0x5C)

# Matches a padded key as it is rendered in a query plan.
KEY_REDACTION_PATTERN = f"[0-9A-F]{{{2 * _BLOCK_BYTES}}}"


def _opaque_literal(value: bytes) -> Column:
    """Wrap a constant in a scalar subquery so that its value is not printed in query plans."""
    return SparkSession.active().createDataFrame(pa.table({"value": [value]})).scalar()


def hmac_sha256(secret: str, message: Column) -> Column:
    """Return the HMAC-SHA256 as 64 lowercase hex digits, or null for a null message.

    Both inputs are encoded as UTF-8. Spark has no built-in HMAC, so it is composed from two
    ``sha2`` calls, which keeps the data in the JVM.
    """
    key = secret.encode()
    padded_key = (
        hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key
    ).ljust(_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        _opaque_literal(bytes(byte ^ pad for byte in padded_key))
        for pad in _HMAC_PAD_BYTES
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )
