"""Customer-name folding: the key under which spellings of one name meet.

Operators type names by hand, so one client shows up as 'Acme', 'ACME ',
or with a decomposed accent. The folded key trims surrounding white space,
puts the text in Unicode NFC form and applies full Unicode case folding.
Spark has no NFC normalisation built in, so this is an Arrow-batched pandas
UDF; callers apply it to *distinct* names (after a partial aggregation),
never once per call.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(name: str | None) -> str | None:
    """The folded key of one name (plain Python, for tests and helpers)."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name.strip()).casefold()


def _make_fold_udf():
    # Built in a closure so Spark ships the function by value: executors need
    # only the standard library and pandas, not this package.
    def fold(names: pd.Series) -> pd.Series:
        def one(name):
            return unicodedata.normalize("NFC", name.strip()).casefold()

        return names.map(one, na_action="ignore")

    return F.pandas_udf(fold, T.StringType())


_FOLD = None


def fold_name(name: Column) -> Column:
    """Folded key of a customer-name Column."""
    global _FOLD
    if _FOLD is None:
        _FOLD = _make_fold_udf()
    return _FOLD(name)
