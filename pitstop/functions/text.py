"""Text normalisation for tags, search phrases and personal data."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def norm_tag(c: Column) -> Column:
    """A tag compared by content: surrounding white space removed, lower case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


@pandas_udf(T.StringType())
def fold_text(s: pd.Series) -> pd.Series:
    """Unicode NFC normalisation then full case folding (Arrow-batched).

    Spark has no built-in for either; ``lower`` does not fold ß to ss or
    match composed and decomposed accents.
    """
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).casefold())


def fold_literal(text: str) -> str:
    """The same folding for a search phrase given on the driver."""
    return unicodedata.normalize("NFC", text).casefold()


def salted_sha256(value: Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``salt`` followed by ``value``."""
    return F.sha2(F.concat(F.lit(salt), value.cast("string")), 256)
