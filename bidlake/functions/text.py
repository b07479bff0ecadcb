"""Normalisation of user-entered names, emails, phone numbers and URLs in filings."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    translate,
    trim,
    when,
)

# Maps each Latin letter that decomposes into an ASCII letter and accents to its lowercase base letter.
_LATIN_LETTERS = {
    letter: base.lower()
    for letter in map(chr, range(ord("A"), 0x250))
    if (base := unicodedata.normalize("NFD", letter)[0]) in string.ascii_letters
}


def null_if_blank(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty or contains only spaces."""
    return when(trim(text) != "", text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold(text: Column) -> Column:
    """Normalise a Latin-script name: lowercase it, strip accents and punctuation, and collapse whitespace."""
    unaccented = translate(
        text, "".join(_LATIN_LETTERS), "".join(_LATIN_LETTERS.values())
    )
    cleaned = regexp_replace(unaccented, r"[^\p{L}\p{N}\p{Z}\s]+", "")
    return null_if_blank(trim(regexp_replace(cleaned, r"[\p{Z}\s]+", " ")))


def email_address(text: Column) -> Column:
    """Trim and lowercase an email address, returning null if it has no ``@``."""
    return when(text.contains("@"), ascii_lower(trim(text)))


def phone_number(text: Column) -> Column:
    """Extract the digits of a phone number, returning null unless there are exactly ten."""
    digits = regexp_replace(text, "[^0-9]+", "")
    return when(length(digits) == 10, digits)


def trigrams(text: Column) -> Column:
    """Return the sorted, distinct character trigrams, or an empty array for fewer than three code points."""
    return sort_array(
        array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))
    )


def link_host(url: Column) -> Column:
    """Extract the lowercase host from an HTTP(S) URL, or return null."""
    return _extract_lowercase(url, r"\Ahttps?://([^/?#]*)")


def link_extension(url: Column) -> Column:
    """Extract the lowercase file extension from the path of an HTTP(S) URL, or return null."""
    return _extract_lowercase(
        url, r"\Ahttps?://[^/?#]*+/[^?#]*\.([A-Za-z0-9]++)(?:[?#]|\z)"
    )


def _extract_lowercase(text: Column, pattern: str) -> Column:
    return ascii_lower(nullif(regexp_extract(text, pattern, 1), lit("")))
