"""Two tokenizers: *words* for length statistics and *terms* for everything else.

Both split on punctuation and whitespace, lowercase, and keep the tokens that start with a-z.
They differ in two separators: a backslash ends a word but not a term, and a vertical tab ends a
term but not a word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators.
PUNCTUATION = "*$&#/\"',.:;?![](){}<>~-_"
WORD_SEPARATORS = PUNCTUATION + " \t\n\r\f\\"
TERM_SEPARATORS = PUNCTUATION + " \t\n\r\f\v"

# Characters whose lowercase starts with a-z: ASCII letters, dotted capital I and the Kelvin sign.
WORD_INITIALS = "a-zA-Z\u0130\u212a"


def _extract_tokens(text: Column | str, start_chars: str, separators: str) -> Column:
    token_char = (
        "[^" + "".join(f"\\x{ord(separator):02x}" for separator in separators) + "]"
    )
    return F.regexp_extract_all(
        text, F.lit(f"(?<!{token_char})[{start_chars}]{token_char}*"), 0
    )


def cased_words(text: Column | str) -> Column:
    """Tokenize text into words, preserving their order and original case.

    Lowercase each word after exploding the array: a letter's lowercase form can depend on the
    characters that follow it, and adjacent words must not affect the result.
    """
    return _extract_tokens(text, WORD_INITIALS, WORD_SEPARATORS)


def terms(text: Column | str) -> Column:
    """Tokenize text into terms, preserving order and duplicates. Null text gives an empty array."""
    return _extract_tokens(F.lower(F.coalesce(text, F.lit(""))), "a-z", TERM_SEPARATORS)


def distinct_terms(text: Column | str) -> Column:
    """Return the distinct terms of a text in order of first occurrence."""
    return F.array_distinct(terms(text))


def utf16_length(text: Column | str) -> Column:
    """Return the length in UTF-16 code units. A surrogate pair, such as an emoji, counts as 2."""
    n_chars = F.length(text)
    may_have_four_byte_char = F.octet_length(text) - n_chars >= 3
    n_surrogate_pairs = F.regexp_count(text, F.lit(r"[\x{10000}-\x{10FFFF}]"))
    return n_chars + F.when(may_have_four_byte_char, n_surrogate_pairs).otherwise(0)


def array_to_string(col_name: str, separator: str) -> Column:
    """Join an array column of any element type into a delimited string."""
    return F.array_join(F.col(col_name).cast("array<string>"), separator)
