"""String expressions: trimming, codes, word splitting and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (``trim`` keeps tabs and newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_code(c: Column | str) -> Column:
    """A code compared without case or surrounding space: stripped and upper-cased."""
    return F.upper(strip(c))


def text_lines(c: Column | str) -> Column:
    """Array of the lines of a text: split on ``\\n``, a ``\\r`` before it dropped.

    A null text gives null, which ``explode`` turns into no rows.
    """
    return F.split(_col(c), r"\r?\n", -1)


def space_tokens(c: Column | str) -> Column:
    """Pieces of a line split on one space character, empty pieces kept."""
    return F.split(_col(c), " ", -1)


def word_tokens(c: Column | str) -> Column:
    """Pieces of a line split on runs of characters outside ``[A-Za-z0-9_]``.

    This is the ASCII ``\\W`` of Java and Python regexes, so an accented letter
    separates words: ``café`` gives ``caf``.
    """
    return F.split(_col(c), r"[^A-Za-z0-9_]+", -1)


# Normalisation of a word, in this order: lower-case, strip surrounding white
# space, strip trailing commas, strip trailing periods, U+2019 to an apostrophe.
def normalize_word(c: Column | str) -> Column:
    w = strip(F.lower(_col(c)))
    w = F.regexp_replace(w, ",+$", "")
    w = F.regexp_replace(w, r"\.+$", "")
    return F.translate(w, "’", "'")


def suffix(c: Column | str, n: int = 2) -> Column:
    """The last ``n`` characters."""
    return F.right(_col(c), F.lit(n))
