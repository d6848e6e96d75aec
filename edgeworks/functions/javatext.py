"""Column expressions that reproduce Java's text and number handling.

Log producers in this domain are JVM programs, so the log format is defined by
``String.trim``, ``String.split``, ``Long.parseLong``, ``Double.parseDouble`` and
``Double.toString``.  Spark's own functions differ in small ways (``trim`` strips
only spaces, ``split`` keeps trailing empty pieces, casts accept padding), so each
rule is restated here as built-in column expressions that stay inside whole-stage
codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Java's String.trim() strips: U+0000 to U+0020 inclusive.
JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# A Java decimal floating-point literal as Double.parseDouble accepts it, after trimming:
# optional sign, then NaN, Infinity, or digits with optional point and exponent and an
# optional d/D/f/F type suffix.  Both patterns are for the whole string.
JAVA_DOUBLE_PATTERN = r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))"

# A Java decimal long as Long.parseLong accepts it: optional sign, ASCII digits only.
JAVA_LONG_PATTERN = r"[+-]?[0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole(s: Column, pattern: str) -> Column:
    """Whether all of ``s`` matches; ``$`` would also match before a final line break."""
    return s.rlike(rf"\A(?:{pattern})\z")


def java_trim(c: Column | str) -> Column:
    """``String.trim()``: strip characters up to U+0020 from both ends."""
    return F.btrim(_col(c), F.lit(JAVA_TRIM_CHARS))


def java_split(c: Column | str, sep: str) -> Column:
    """``String.split(sep)`` for a one-character literal separator.

    Leading and inner empty pieces are kept, trailing empty pieces are dropped, a
    string of only separators gives an empty array and the empty string gives one
    empty piece.  Null gives null.
    """
    s = _col(c)
    esc = "\\" + sep if sep in r".^$|?*+()[]{}\\" else sep
    stripped = F.rtrim(s, F.lit(sep))
    return (
        F.when(s.isNull(), F.lit(None))
        .when((stripped == "") & (s != ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def parse_java_long(c: Column | str) -> Column:
    """``Long.parseLong``: signed ASCII digits, no padding; null when it would throw."""
    s = _col(c)
    return F.when(_whole(s, JAVA_LONG_PATTERN), s.try_cast("bigint"))


def is_java_double(c: Column | str) -> Column:
    """Whether ``Double.parseDouble`` accepts the string (null input gives false)."""
    s = java_trim(c)
    return F.coalesce(_whole(s, JAVA_DOUBLE_PATTERN), F.lit(False))


def parse_java_double(c: Column | str) -> Column:
    """``Double.parseDouble``: the value, or null where Java would throw."""
    s = java_trim(c)
    body = F.regexp_replace(s, "[fFdD]$", "")
    return F.when(_whole(s, JAVA_DOUBLE_PATTERN), body.try_cast("double"))


def java_double_string(c: Column | str) -> Column:
    """``Double.toString``: ``6000.0``, ``1.4127085E7``, ``NaN``, ``Infinity``.

    Spark's double-to-string cast already follows Java's shortest-repr rules,
    including scientific notation from 1e7 upward and below 1e-3.
    """
    return _col(c).cast("string")


def java_lower(c: Column | str) -> Column:
    """Locale-independent Unicode lower-casing with full mappings.

    Spark delegates non-ASCII input to ``String.toLowerCase``, which maps ``İ`` to
    ``i`` plus U+0307 and a word-final ``Σ`` to ``ς``.
    """
    return F.lower(_col(c))
