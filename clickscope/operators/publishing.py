"""A click table that may be given to others: no user can be told, and no rare query gives one away."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.schema import CLICK_FIELDS

BLOCK = 64  # bytes of SHA-256's block, to which HMAC pads its key


def keyed_hash(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of ``text`` under ``secret``, in lower-case hex."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    outer, inner = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x5C, 0x36))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def publishable_clicks(log: DataFrame, secret: str, min_users: int = 5) -> DataFrame:
    """The clicks on queries of at least ``min_users`` users, with a key in place of each user.

    The same user has the same key on all days.  Without ``secret``, which must
    not be empty, nobody can compute a user's key from their ID.  Columns that
    lead back to the source are left out.
    """
    if not secret:
        raise ValueError("publishing needs a secret")
    users = log.select("query", "user_id").distinct().groupBy("query").agg(F.count("user_id").alias("users"))
    known = users.where(F.col("users") >= min_users).select("query")
    kept = [c for c in CLICK_FIELDS if c not in ("visit_time", "user_id")]
    return log.join(known, "query", "left_semi").select(
        "log_date", "visit_time", keyed_hash(F.col("user_id"), secret).alias("user_key"), *kept)
