"""Column expressions for record text: decoding, tokenizing, rendering.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of ASCII letters, digits and underscore; everything
# else separates tokens. Java's \W is just that, and much faster than the same class spelt out.
SEPARATOR_PATTERN = r"\W+"
WORD_CHAR_PATTERN = r"[A-Za-z0-9_]"


def utf8_text(col: Column | str) -> Column:
    """Decode UTF-8 bytes to text; each maximal ill-formed subsequence becomes U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def utf8_bytes(col: Column | str) -> Column:
    """Encode text as UTF-8 bytes."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("binary")


def word_parts(text: Column | str) -> Column:
    """Lower-case (Unicode rules) and split on separator runs, keeping empty parts."""
    c = F.col(text) if isinstance(text, str) else text
    return F.split(F.lower(c), SEPARATOR_PATTERN, -1)


def keep_part(part: Column, pos: Column, parts: Column) -> Column:
    """Whether split part ``pos`` is a token.

    A text without a separator is one token, even when empty. Otherwise empty
    parts are dropped, except a leading empty part while some part is non-empty
    (trailing empty parts never survive, and inner parts are never empty).
    """
    return (part != "") | ((pos == 0) & (
        (F.size(parts) == 1) | F.exists(parts, lambda p: p != "")))


def tokenize(text: Column | str) -> Column:
    """Array of the text's tokens; null text gives null."""
    parts = word_parts(text)
    return F.filter(parts, lambda p, i: keep_part(p, i, parts))


def render_list(arr: Column | str) -> Column:
    """Render a list as ``[a, b]``: unquoted, comma-space separated."""
    c = F.col(arr) if isinstance(arr, str) else arr
    return F.concat(F.lit("["), F.array_join(c, ", ", "null"), F.lit("]"))


def append_if_absent(arr: Column, value: Column) -> Column:
    """Append ``value`` unless the list already holds it; order is kept."""
    return F.array_distinct(F.array_append(arr, value))


def join_label(left: Column | str, right: Column | str) -> Column:
    """The joined value ``left: right``."""
    lc = F.col(left) if isinstance(left, str) else left
    rc = F.col(right) if isinstance(right, str) else right
    return F.concat(lc, F.lit(": "), rc)


def long_to_bytes(col: Column | str) -> Column:
    """A long as 8 bytes, big-endian two's complement."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unhex(F.lpad(F.hex(c.cast("long")), 16, "0"))


def bytes_to_long(col: Column | str) -> Column:
    """Inverse of :func:`long_to_bytes`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.hex(c), 16, -10).cast("long")


def epoch_millis(col: Column | str) -> Column:
    """Milliseconds since the epoch of a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_millis(c)


def from_millis(col: Column | str) -> Column:
    """Timestamp from milliseconds since the epoch."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(c)
