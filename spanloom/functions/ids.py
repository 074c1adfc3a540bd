"""Conversions between string and numeric representations of trace and span ids.

Span ids are unsigned 64-bit integers. They are stored as ``decimal(20,0)`` and are never cast
to a floating-point type.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    lit,
    lower,
    lpad,
    md5,
    replace,
    substring,
    unhex,
    when,
)

from spanloom.functions import ColumnOrName, as_column

SPAN_ID_TYPE = "decimal(20,0)"
SPAN_ID_DIGITS = 16

_HALF_RANGE = Decimal(2**63)
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def span_id_to_hex(span_id: ColumnOrName, padded: bool = False) -> Column:
    """Format as lowercase hex: whole bytes without leading zero bytes, or padded to 16 digits."""
    hex_id = conv(as_column(span_id).cast("string"), 10, 16)
    return lower(lpad(hex_id, SPAN_ID_DIGITS, "0") if padded else F.hex(unhex(hex_id)))


def span_id_from_hex(hex_id: ColumnOrName) -> Column:
    """Parse up to 16 hex digits as a span id. Return 0 for '' and null for longer input."""
    checked_hex = when(F.length(hex_id) <= SPAN_ID_DIGITS, concat(lit("0"), hex_id))
    return conv(checked_hex, 16, 10).cast(SPAN_ID_TYPE)


def span_id_to_key(span_id: ColumnOrName) -> Column:
    """Convert a span id to an order-preserving ``bigint``, for cheaper sorts, hashes and joins."""
    return (as_column(span_id) - lit(_HALF_RANGE)).cast("bigint")


def span_id_from_key(key: ColumnOrName) -> Column:
    """Convert a key from :func:`span_id_to_key` back to a span id."""
    return (as_column(key) + lit(_HALF_RANGE)).cast(SPAN_ID_TYPE)


def trace_id_to_hex(trace_id: ColumnOrName) -> Column:
    """Format a UUID as 32 lowercase hex digits."""
    return lower(replace(trace_id, lit("-"), lit("")))


def trace_id_from_hex(hex_id: ColumnOrName) -> Column:
    """Format 32 hex digits as a hyphenated UUID, preserving nulls."""
    groups = [substring(hex_id, start, length) for start, length in _UUID_GROUPS]
    return when(as_column(hex_id).isNotNull(), concat_ws("-", *groups))


def is_sampled(trace_id: ColumnOrName, probability: float) -> Column:
    """Return a deterministic sampling decision based on a hash of the trace id alone."""
    if not 0 <= probability <= 1:
        raise ValueError(f"probability must lie between 0 and 1, got {probability}")
    trace_hash = conv(substring(md5(trace_id), 1, 8), 16, 10).cast("bigint")
    return trace_hash < float(probability) * 2**32
