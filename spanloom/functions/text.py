"""Case folding and SQL statement fingerprints."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lower,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)

from spanloom.functions import ColumnOrName

# Applied in order to the lowercased statement. The patterns avoid repeated groups, which would
# overflow the regex engine's stack on a list of thousands of literals.
_FINGERPRINT_REWRITES = (
    (r"'[^']*+'", "?"),
    (r"(?<![a-z_0-9])[0-9]++(?![a-z_])", "?"),
    (r"[ \t\r\n]+", " "),
    (r"\?[?,. ]*\?", "?"),
)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def fingerprint(statement: ColumnOrName) -> Column:
    """Lowercase SQL, collapse whitespace and replace each literal or literal list with ``?``."""
    normalized = ascii_lower(statement)
    for pattern, replacement in _FINGERPRINT_REWRITES:
        normalized = regexp_replace(normalized, pattern, replacement)
    return trim(normalized)
