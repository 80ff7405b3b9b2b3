"""Unicode text normalisation used to find near-miss category values."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_text(v: str) -> str:
    """Unicode NFKC, then full case folding, then trimming white space at both ends."""
    return unicodedata.normalize("NFKC", v).casefold().strip()


@F.pandas_udf(T.StringType())
def normalize_udf(values: pd.Series) -> pd.Series:
    """normalize_text over a batch of values; NULL stays NULL."""
    return values.map(lambda v: None if v is None else normalize_text(v))


# Ship this module's code with the UDF, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
