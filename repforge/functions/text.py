"""Text expressions: phones, traffic sources, regex counting and extraction, URLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from phone numbers: '+', white space, '-', '(' and ')'.
PHONE_PUNCTUATION = r"(?U)[+\s()\-]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_phone(c, digits: int = 10) -> Column:
    """Phone key: punctuation removed, last ``digits`` characters kept.

    Only ``+``, white space, ``-``, ``(`` and ``)`` are removed, so letters and
    dots stay (``'912.345.6789'`` gives ``'2.345.6789'``).  Shorter values come
    back whole and NULL stays NULL.  The result is idempotent.
    """
    if isinstance(digits, bool) or not isinstance(digits, int) or not 1 <= digits <= 10:
        raise ValueError("digits must be an integer from 1 to 10")
    cleaned = F.regexp_replace(_col(c).cast("string"), PHONE_PUNCTUATION, "")
    return F.right(cleaned, F.lit(digits))


def strip_ws(c) -> Column:
    """Leading and trailing white space removed."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def normalize_label(c) -> Column:
    """Free-form category text trimmed and lower-cased: ``' Search'`` -> ``'search'``."""
    return F.lower(strip_ws(c))


def count_matches(c, pattern: str) -> Column:
    """Number of non-overlapping regex matches, scanning left to right; NULL counts 0."""
    return F.coalesce(F.regexp_count(_col(c).cast("string"), F.lit(pattern)), F.lit(0))


def first_match(c, patterns: Sequence[str]) -> Column:
    """Struct ``(pattern_no, match)`` of the first pattern, in list order, that matches.

    List order beats position in the text; ``match`` is the leftmost text the
    winning pattern matches.  No match or NULL input gives NULL in both fields.
    """
    s = _col(c).cast("string")
    typ = "struct<pattern_no:int,match:string>"
    branches = [
        F.when(s.rlike(p), F.struct(F.lit(i).alias("pattern_no"), F.regexp_extract(s, p, 0).alias("match")))
        for i, p in enumerate(patterns, start=1)
    ]
    if not branches:
        return F.lit(None).cast(typ)
    return F.coalesce(*branches, F.lit(None).cast(typ))


def url_query(c) -> Column:
    """Query string of a URL: after the first '?' and before any '#'; NULL without '?'."""
    s = _col(c)
    return F.when(s.contains("?"), F.regexp_extract(s, r"^[^?]*\?([^#]*)", 1))


def query_param(query, name: str) -> Column:
    """Value of the first ``name`` token of a query string, percent-decoded as UTF-8.

    Tokens split at their first '='; a token without '=' has an empty value.
    '+' is kept as a literal plus sign rather than read as a space.
    """
    q = _col(query)
    tokens = F.split(q, "&")
    hits = F.filter(tokens, lambda t: F.substring_index(t, "=", 1) == F.lit(name))
    tok = F.get(hits, 0)
    raw = F.when(tok.contains("="), F.substr(tok, F.instr(tok, "=") + 1)).otherwise(F.lit(""))
    decoded = F.try_url_decode(F.regexp_replace(raw, r"\+", "%2B"))
    return F.when(tok.isNotNull(), decoded)
