"""Text cleaning expressions for typed order forms and message keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, trimmed at both ends (a plain trim() only removes spaces).
_EDGE_CHARS = "".join(chr(c) for c in range(0x21))
# The 32 ASCII punctuation characters.
_ASCII_PUNCT = r"\p{Punct}"

ID_PATTERN = r"\A[A-Z]+\z"
"""A clean employee ID: one or more ASCII capitals."""

NAME_PATTERN = r"\A[A-Z][a-z]+\z"
"""A clean name: one ASCII capital followed by one or more ASCII lower-case letters."""

EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
"""The console's e-mail address pattern, matched against the whole text."""


def strip_edges(c: Column) -> Column:
    """Remove characters up to U+0020 at both ends."""
    return F.trim(c, F.lit(_EDGE_CHARS))


def drop_punctuation(c: Column) -> Column:
    """Remove every ASCII punctuation character."""
    return F.regexp_replace(c, _ASCII_PUNCT, "")


def capitalize_first(c: Column) -> Column:
    """Upper-case the first character only (``initcap`` would change every word)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 2147483647))


def keep_if(c: Column, pattern: str) -> Column:
    """``c`` when its whole text matches ``pattern``, else null."""
    return F.when(c.rlike(pattern), c)


def typed_id(c: Column) -> Column:
    """Trim, upper-case (full Unicode mapping, so 'ß' becomes 'SS') and drop punctuation; other characters stay."""
    return drop_punctuation(F.upper(strip_edges(c)))


def clean_id(c: Column) -> Column:
    """A typed ID without case and punctuation; valid only as ASCII capitals."""
    return keep_if(typed_id(c), ID_PATTERN)


def person_id() -> Column:
    """One name for all spellings of an employee's ``Id``: the cleaned ID, or the exact one where it cannot be cleaned."""
    return F.coalesce(clean_id(F.col("Id")), F.col("Id"))


def clean_name(c: Column) -> Column:
    """Trim, lower-case, capitalize the first character, *then* drop
    punctuation; valid only as one capitalized ASCII word."""
    return keep_if(drop_punctuation(capitalize_first(F.lower(strip_edges(c)))), NAME_PATTERN)


def valid_email(c: Column) -> Column:
    """The address unchanged when it matches the console pattern, else null."""
    return keep_if(c, EMAIL_PATTERN)
