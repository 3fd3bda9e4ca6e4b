"""Keyed-hash (HMAC-SHA256) pseudonym labels as a native Spark expression.

Spark has no HMAC function, so RFC 2104 is spelled with ``sha2``:
``H((K ^ opad) || H((K ^ ipad) || m))``. The two padded keys are derived from
the salt on the driver and enter the plan as binary literals; they reveal the
salt, so :func:`redact_keys` hides 64-byte binary literals from plans and logs
through ``spark.sql.redaction.string.regex``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BLOCK = 64
# Matches the hex rendering of the 64-byte padded keys in plan strings.
KEY_REDACTION_REGEX = "0x[0-9A-Fa-f]{128}|X'[0-9A-Fa-f]{128}'"


def padded_keys(salt: str) -> tuple[bytes, bytes]:
    """Inner and outer padded keys of HMAC-SHA256 for a UTF-8 salt."""
    if not isinstance(salt, str) or salt == "":
        raise ValueError("salt must be a non-empty string")
    key = salt.encode("utf-8")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def redact_keys(spark: SparkSession) -> None:
    """Hide padded HMAC keys in plan strings shown by explain, the UI and logs."""
    current = spark.conf.get("spark.sql.redaction.string.regex", None)
    if not current:
        spark.conf.set("spark.sql.redaction.string.regex", KEY_REDACTION_REGEX)
    elif KEY_REDACTION_REGEX not in current:
        spark.conf.set("spark.sql.redaction.string.regex", f"{current}|{KEY_REDACTION_REGEX}")


def hmac_hex(message: Column, salt: str) -> Column:
    """Lower-case hex HMAC-SHA256 of a string column (UTF-8) under ``salt``."""
    ipad, opad = padded_keys(salt)
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(ipad)), message.cast("binary")), 256))
    return F.sha2(F.concat(F.lit(bytearray(opad)), inner), 256)


def hmac_label(feature: str, value: Column, salt: str) -> Column:
    """``<feature>_<hex>`` where hex is the HMAC of ``<feature>:<value>``; null stays null."""
    message = F.concat(F.lit(f"{feature}:"), value)
    return F.when(value.isNotNull(), F.concat(F.lit(f"{feature}_"), hmac_hex(message, salt)))
