"""Identifiers: run-id checks and deterministic UUIDs from natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def is_uuid_like(run_id: Column) -> Column:
    """True when the text is 32 hex digits after dropping an optional
    ``urn:uuid:`` prefix, braces and hyphens (either case)."""
    core = F.regexp_replace(F.regexp_replace(run_id, r"^urn:uuid:", ""), r"[{}\-]", "")
    return core.rlike(r"^[0-9a-fA-F]{32}$")


def is_uuid(text: Column) -> Column:
    """True for the 8-4-4-4-12 hex form."""
    return text.rlike(UUID_PATTERN)


def uuid_from(*keys: Column) -> Column:
    """A UUID-shaped id derived only from the given key columns.

    The same keys always give the same id, so reruns and redeliveries of
    the same natural record agree.  Nulls are kept distinct from text.
    """
    parts = [F.coalesce(k.cast("string"), F.lit("\u0000")) for k in keys]
    h = F.md5(F.concat_ws("\u0001", *parts))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("3"), F.substring(h, 14, 3)),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def payload_key(text: Column) -> Column:
    """A 256-bit digest of the exact text; equal texts share it."""
    return F.unhex(F.sha2(text, 256))
