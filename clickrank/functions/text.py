"""Text normalisation shared by titles and searches.

Rule: Unicode NFC, lower case, then maximal runs of Unicode letters and digits as
tokens, in order with repeats.  Spark SQL has no Unicode normalisation function,
so this one small step runs as a vectorised (Arrow-batched) pandas UDF; callers
apply it to distinct texts only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

TOKEN = regex.compile(r"[\p{L}\p{N}]+")


def tokenize(text: str | None) -> list[str]:
    """Tokens of one text by the normalisation rule; an empty list for null."""
    if text is None:
        return []
    return TOKEN.findall(unicodedata.normalize("NFC", text).lower())


@F.pandas_udf(ArrayType(StringType()))
def _tokens_udf(texts: pd.Series) -> pd.Series:
    return texts.map(tokenize)


def tokens(text: Column) -> Column:
    """Column of token lists for ``text``."""
    return _tokens_udf(text)


def normalized_text(text: Column) -> Column:
    """Tokens joined by one space: the normalised form of a search text."""
    return F.array_join(tokens(text), " ")
