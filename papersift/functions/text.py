"""Text expressions: sentence splitting, cleaning and tokens.

All of these but ``nfc`` are built-in Spark expressions, evaluated in the
JVM without a Python hop.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A cut is a run of plain spaces (U+0020 only) right after '.', '!' or '?';
# the mark stays with the left piece, and a line break after a mark never cuts.
SENTENCE_CUT = r"(?<=[.!?]) +"

# Leading and trailing white space as Python's str.strip sees it: Unicode
# White_Space plus the four information separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"
EDGE_WHITESPACE = rf"(?U)\A{_WS}+|{_WS}+\z"

# Real carriage returns and line feeds left inside a sentence.
LINE_BREAK = r"[\r\n]"

# Two-character escape sequences backslash-n and backslash-r, which an older
# cleaning step turned into spaces (and so damaged LaTeX such as \nu).
ESCAPED_LINE_BREAK = r"\\[nr]"

# Tokens: maximal runs of Unicode letters or digits.
TOKEN = r"[\p{L}\p{N}]+"


def strip_edges(text: Column) -> Column:
    """Remove leading and trailing white space, line breaks included."""
    return F.regexp_replace(text, F.lit(EDGE_WHITESPACE), F.lit(""))


def split_pieces(text: Column) -> Column:
    """Cut text at sentence ends and strip each piece; empty pieces are kept.

    A null text gives null; an empty or blank text gives one empty piece.
    """
    return F.transform(F.split(text, SENTENCE_CUT, -1), strip_edges)


def clean_line_breaks(sentence: Column) -> Column:
    """Replace each real CR and each LF by one space."""
    return F.regexp_replace(sentence, F.lit(LINE_BREAK), F.lit(" "))


def clean_escaped_line_breaks(sentence: Column) -> Column:
    """Replace each backslash-n and backslash-r sequence by one space."""
    return F.regexp_replace(sentence, F.lit(ESCAPED_LINE_BREAK), F.lit(" "))


def split_sentences(text: Column, newlines: str = "real") -> Column:
    """Sentences of a text as an array of strings.

    ``newlines`` chooses the cleaning applied after stripping:
    ``"real"`` turns real line breaks into spaces (the store's rule),
    ``"literal"`` turns escaped ``\\n``/``\\r`` sequences into spaces,
    ``"keep"`` leaves the pieces as stripped.
    """
    pieces = split_pieces(text)
    if newlines == "real":
        return F.transform(pieces, clean_line_breaks)
    if newlines == "literal":
        return F.transform(pieces, clean_escaped_line_breaks)
    if newlines == "keep":
        return pieces
    raise ValueError(f"unknown newlines mode {newlines!r}")


def tokens(text: Column) -> Column:
    """Maximal runs of letters or digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)


def primary_category(categories: Column) -> Column:
    """The first space-separated category code (all of it if no space)."""
    return F.substring_index(categories, " ", 1)


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC form (Spark SQL has no normalisation function)."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def question_key(text: Column) -> Column:
    """A question's text with case, Unicode form and runs of white space folded.

    NFC first, then lower case, then every run of white space to one space,
    trimmed at both ends.
    """
    folded = F.lower(nfc(text))
    return strip_edges(F.regexp_replace(folded, F.lit(rf"(?U){_WS}+"), F.lit(" ")))
