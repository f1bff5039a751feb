"""Normalization and tokenization of business names for matching."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_name(name: Column) -> Column:
    """Remove spaces and lowercase ASCII letters."""
    return F.translate(name, string.ascii_uppercase + " ", string.ascii_lowercase)


def trigrams(text: Column) -> Column:
    """Return the distinct code point trigrams of the text. The regex uses a lookahead to match overlapping trigrams."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def words(text: Column) -> Column:
    """Tokenize text in any script into words, lowercasing ASCII letters. Null input gives an empty array."""
    return F.regexp_extract_all(
        ascii_lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
