"""Text normalisation helpers for matching names, titles and contacts."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _make_text_key_udf():
    """Build the UDF inside a function so it is shipped to workers by value.

    Workers then need nothing but the standard library, whatever the path
    they import from.
    """
    spaces = re.compile(r"\s+")

    def key(s: str) -> str:
        return spaces.sub(" ", unicodedata.normalize("NFKC", s).casefold().strip())

    @F.pandas_udf(T.StringType())
    def text_key_udf(values: pd.Series) -> pd.Series:
        return values.map(key, na_action="ignore")

    return text_key_udf


_text_key_udf = _make_text_key_udf()


def text_key(c: Column | str) -> Column:
    """NFKC-normalised, case-folded text with trimmed, single-spaced white space.

    Spark has no Unicode normalisation function, so this one step runs as an
    Arrow-batched pandas UDF; everything around it stays in the JVM.
    """
    return _text_key_udf(F.col(c) if isinstance(c, str) else c)


def email_key(c: Column | str) -> Column:
    """Trimmed, lower-cased e-mail; null when empty or without '@'."""
    c = F.col(c) if isinstance(c, str) else c
    e = F.lower(F.trim(c))
    return F.when((F.length(e) > 0) & (F.instr(e, "@") > 0), e)


def phone_key(c: Column | str, min_digits: int = 7) -> Column:
    """Digits of a phone number; null when fewer than ``min_digits`` remain."""
    c = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)


def is_form_template(first: str = "first_name", last: str = "last_name") -> Column:
    """True for an untouched form template (placeholder names, compared exactly)."""
    return F.coalesce((F.col(first) == "firstName") & (F.col(last) == "lastName"), F.lit(False))
