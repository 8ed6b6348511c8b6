"""Column functions for text: search folding, tokens and normal tokens.

All of them are built-in Spark expressions (regular expressions and array
higher-order functions), so they run inside the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters that are neither Unicode letters nor digits; search
# folding turns each run into one space.
NON_WORD = r"[^\p{L}\p{N}]+"

# A token: a run of letters and digits, possibly joined by an apostrophe,
# a typographic apostrophe or a hyphen; or any single character that is not
# a letter, digit, separator or control character.
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:['’-][\p{L}\p{N}]+)*|[^\p{L}\p{N}\p{Z}\p{Cc}]"

# Every character outside a token is a separator or a control character, so
# capturing the run before each token lets a slice of (gap, token) pieces
# rebuild the original text exactly.
GAP_TOKEN_PATTERN = r"([\p{Z}\p{Cc}]*)(" + TOKEN_PATTERN + ")"

NON_LETTER = r"[^\p{L}]"

# Joins the normal tokens of a phrase into one lookup key.
KEY_SEP = "\u0001"


def fold(text: Column) -> Column:
    """Lower-case, turn each non-letter/digit run into one space, trim, pad with spaces.

    ``fold(text)`` contains ``fold(term)`` exactly when the term's words occur
    as consecutive whole words of the text, ignoring case and punctuation.
    """
    core = F.trim(F.regexp_replace(F.lower(text), NON_WORD, " "))
    return F.concat(F.lit(" "), core, F.lit(" "))


def fold_core(text: Column) -> Column:
    """``fold`` without the padding spaces (empty when there is no letter or digit)."""
    return F.trim(F.regexp_replace(F.lower(text), NON_WORD, " "))


def tokens(text: Column) -> Column:
    """The tokens of ``text`` in order (array; null for null text)."""
    return F.regexp_extract_all(text, F.lit(GAP_TOKEN_PATTERN), 2)


def gaps(text: Column) -> Column:
    """The separator run before each token, aligned with ``tokens``."""
    return F.regexp_extract_all(text, F.lit(GAP_TOKEN_PATTERN), 1)


def normal(token: Column) -> Column:
    """The token's letters only, case kept; null when no letter remains."""
    return F.nullif(F.regexp_replace(token, NON_LETTER, ""), F.lit(""))


def normals(token_array: Column) -> Column:
    """``normal`` of every token, aligned with the token array (nulls kept)."""
    return F.transform(token_array, normal)


def kept_normals(token_array: Column) -> Column:
    """The non-null normals in order (the tokens tagging and sentiment see)."""
    return F.filter(normals(token_array), lambda n: n.isNotNull())


def features(token_array: Column) -> Column:
    """Distinct lower-cased non-null normals: the sentiment model's features."""
    return F.array_distinct(F.transform(kept_normals(token_array), F.lower))


def has_word_char(text: Column) -> Column:
    return text.rlike(r"[\p{L}\p{N}]")


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def is_blank(text: Column) -> Column:
    """True for text that is empty or only white space (separators and controls)."""
    return ~text.rlike(r"[^\p{Z}\p{Cc}\s]")


def index_range(size: Column) -> Column:
    """``[0, size)`` as an array; empty when size is 0 (``sequence(0, -1)`` is not)."""
    return F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))


def document(text: Column) -> Column:
    """The whole text as one annotated document: struct(begin, end, result) in code points."""
    return F.struct(F.lit(0).alias("begin"), (F.length(text) - 1).alias("end"), text.alias("result"))
