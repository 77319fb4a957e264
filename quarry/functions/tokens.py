"""Tokenisation of text lines.

Space tokens follow ``line.split(" ")`` in Java: the separator is exactly one
space, so doubled and leading spaces give empty tokens, trailing empty tokens
are dropped, the empty line is one empty token, and a line of only spaces has
none. Tabs, carriage returns, case, punctuation and Unicode form stay inside
tokens, which compare byte for byte.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing characters that are neither letters nor digits.
EDGE_NON_ALNUM = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+\z"


def space_tokens(line: Column) -> Column:
    """ARRAY<STRING> of the space-separated tokens of ``line``."""
    trimmed = F.rtrim(line)  # rtrim removes trailing U+0020 only
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def token_count(line: Column) -> Column:
    """Number of space tokens of ``line`` without materialising them."""
    trimmed = F.rtrim(line)
    spaces = F.length(trimmed) - F.length(F.regexp_replace(trimmed, " ", ""))
    return (F.when(line == "", F.lit(1))
            .when(trimmed == "", F.lit(0))
            .otherwise(spaces + 1)).cast("bigint")


def is_blank(line: Column) -> Column:
    """True for the empty line and lines made only of white space."""
    return F.regexp_replace(line, r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]+", "") == ""


@F.pandas_udf(T.ArrayType(T.StringType()))
def normalized_pieces(texts: pd.Series) -> pd.Series:
    """NFC-normalise, lower-case and split each text at runs of Unicode white space.

    Spark has no Unicode normalisation function, so this one step runs in
    Python over Arrow batches; trimming and counting stay in the JVM.
    """
    return texts.map(lambda s: unicodedata.normalize("NFC", s).lower().split())


def trim_edge_punctuation(word: Column) -> Column:
    """Remove leading and trailing characters outside Unicode categories L and N."""
    return F.regexp_replace(word, EDGE_NON_ALNUM, "")
