"""Line clean-up and the four tokenisers used by the word-count jobs.

Each tokeniser maps a string column to an array of tokens, so callers can
``explode`` or ``posexplode`` it and keep the whole job inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the whitespace tokeniser: space, tab, LF, CR, form feed.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"
# Separators of the punctuation tokeniser: space, double quote, comma, both parentheses, asterisk.
PUNCTUATION_TOKEN = r'[^ ",()*]+'

TOKENIZERS = ("space", "space_trimmed", "whitespace", "punctuation")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(c: Column | str) -> Column:
    """Drop one trailing carriage return, as left behind by CRLF line endings."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def first_tab_field(c: Column | str) -> Column:
    """Text before the first tab (all of it without a tab); an empty field is null."""
    field = F.substring_index(_col(c), "\t", 1)
    return F.when(field != "", field)


def tokens(c: Column | str, tokenizer: str) -> Column:
    """Array of tokens of ``c`` under one of :data:`TOKENIZERS`.

    * ``space``: split at every single space and keep all empty tokens.
    * ``space_trimmed``: as ``space`` but trailing empty tokens are dropped;
      an empty text still gives one empty token, a text of spaces gives none.
    * ``whitespace``: maximal runs of characters other than space, tab, LF,
      CR and form feed.
    * ``punctuation``: maximal runs of characters other than space, ``"``,
      ``,``, ``(``, ``)`` and ``*``.
    """
    c = _col(c)
    empty_token = F.array(F.lit(""))
    if tokenizer == "space":
        return F.when(c == "", empty_token).otherwise(F.split(c, " ", -1))
    if tokenizer == "space_trimmed":
        trimmed = F.rtrim(c)
        return (
            F.when(c == "", empty_token)
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1))
        )
    if tokenizer == "whitespace":
        return F.regexp_extract_all(c, F.lit(WHITESPACE_TOKEN), F.lit(0))
    if tokenizer == "punctuation":
        return F.regexp_extract_all(c, F.lit(PUNCTUATION_TOKEN), F.lit(0))
    raise ValueError(f"unknown tokenizer {tokenizer!r}; expected one of {TOKENIZERS}")
