"""Number parsing for text exported by report tools.

Exports carry numbers as text in mixed locales: ``1234.56``, ``1 234,56`` with
no-break spaces, ``1 234,56 ₽``, ``1.23e3``, padded values, ``-`` and empty
strings.  Spark's own ``try_cast`` is too lenient for these (it accepts Java
suffixes such as ``1f``), so every parser first checks the text against a plain
decimal pattern and only then casts.  All parsers return NULL for text that does
not fit; none of them raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number: optional sign, digits, optional '.' fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"

_NON_ASCII = r"[^\x00-\x7F]"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _plain_number(s: Column) -> Column:
    """The text itself when it is a plain decimal number, else NULL (one regex pass)."""
    return F.nullif(F.regexp_extract(s, DECIMAL_PATTERN, 0), F.lit(""))


def parse_decimal(c) -> Column:
    """Text that is a plain decimal number (spaces trimmed) as a double, else NULL."""
    return _plain_number(F.trim(_col(c).cast("string"))).try_cast("double")


def _to_int32(d: Column) -> Column:
    """Double truncated toward zero, NULL outside the 32-bit range (``try_cast``)."""
    return d.try_cast("int")


def parse_plain_int(c) -> Column:
    """A plain decimal number truncated toward zero to a 32-bit int, else NULL."""
    return _to_int32(parse_decimal(c))


def parse_int(c) -> Column:
    """Integer text with non-ASCII characters ignored.

    Removes every non-ASCII character (no-break spaces, currency signs, a
    Unicode minus, which therefore loses its sign), trims ASCII spaces, reads a
    plain decimal number and truncates it toward zero.  Inner ASCII spaces and
    results outside the 32-bit range give NULL.
    """
    s = F.regexp_replace(_col(c).cast("string"), _NON_ASCII, "")
    return parse_plain_int(s)


def parse_rounded_int(c, ascii_only: bool = True) -> Column:
    """Decimal-comma money text as an int rounded half to even.

    Removes all whitespace, turns every comma into a dot, removes non-ASCII
    characters, then reads a plain decimal number and rounds it with banker's
    rounding (``bround``).  ``'1,234'`` is therefore 1 and ``'1,234.5'`` NULL.
    Whitespace and non-ASCII characters are disjoint from the comma, so the
    two removals run as one regex.  With ``ascii_only=False`` only white space
    goes, no-break spaces included, and text with other non-ASCII characters is NULL.
    """
    drop = r"\s+|[^\x00-\x7F]+" if ascii_only else r"(?U)\s+"
    s = F.regexp_replace(_col(c).cast("string"), drop, "")
    s = F.translate(s, ",", ".")
    d = _plain_number(s).try_cast("double")
    return _to_int32(F.bround(d, 0))
