"""Canonical text forms for finding label variants."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _canonical(value):
    if not isinstance(value, str):
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


@F.pandas_udf(T.StringType())
def _canonical_udf(values: pd.Series) -> pd.Series:
    return values.map(_canonical)


def canonical_label(col) -> Column:
    """NFC form, surrounding white space removed, lower case.

    Spark has no Unicode normaliser, so this one helper runs in Python on
    Arrow batches; callers apply it to distinct values only.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _canonical_udf(c)


@F.pandas_udf(T.StringType())
def _clean_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v).strip() if isinstance(v, str) else None)


def clean_label(col) -> Column:
    """NFC form with surrounding white space removed; meant for distinct values, as :func:`canonical_label`."""
    return _clean_udf(F.col(col) if isinstance(col, str) else col)


def clean_code(col) -> Column:
    """A code with surrounding white space removed, upper-cased ('usd ' is 'USD')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))
