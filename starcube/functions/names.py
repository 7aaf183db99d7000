"""Country-name normalisation: Unicode NFC, outer white space removed, full case folding.

Spark has no built-in Unicode normalisation, so this is a vectorised pandas
UDF.  Callers apply it to the *distinct* names of a table (a few hundred
spellings), never to every row, and join the result back.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_text(name: str | None) -> str | None:
    """NFC, strip outer white space, full case fold (``str.casefold``)."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().casefold()


@F.pandas_udf(T.StringType())
def _normalize_series(names: pd.Series) -> pd.Series:
    return names.map(normalize_text, na_action="ignore")


def normalized_name(col: Column | str) -> Column:
    """Column expression giving the normalised form of a name column."""
    return _normalize_series(F.col(col) if isinstance(col, str) else col)
