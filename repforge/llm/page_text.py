"""The readable text of web pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements around the text of a page, with all that they hold; one that never ends reaches to the end of the page.
ASIDE = r"(?is)<(script|style|title|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
LINE_TAGS = r"(?i)<(?:/?(?:p|div|li|tr|h[1-6]|article|section|ul|ol|table)|br)\b[^>]*+(?:>|\z)"
TAGS = r"</?[A-Za-z!][^>]*+(?:>|\z)"
#: The ampersand comes last, so that nothing is decoded twice.
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": " ", "&amp;": "&"}


def page_text(html: Column) -> Column:
    """Text of a page without markup, scripts, menus and footers, a line for each block; null without any."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, ASIDE, ""), LINE_TAGS, "\n"), TAGS, "")
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    text = F.btrim(F.regexp_replace(text, r"\s*\n\s*", "\n"), F.lit(" \t\r\n"))
    return F.when(text != "", text)
