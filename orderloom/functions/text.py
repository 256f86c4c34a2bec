"""Normalization and tokenization of free-text labels and product names."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property, which includes the no-break spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_text(text: Column | str) -> Column:
    """Normalize text for comparison: convert to Unicode NFC, lowercase and trim whitespace.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct values,
    not to every row.
    """

    @F.pandas_udf("string")
    def normalize_udf(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda value: unicodedata.normalize("NFC", value)
            .lower()
            .strip(WHITE_SPACE),
            na_action="ignore",
        )

    return normalize_udf(text)


def distinct_words(text: Column | str) -> Column:
    """Extract the distinct alphanumeric tokens from text in any script."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0))
