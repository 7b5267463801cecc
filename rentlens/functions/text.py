"""Text normalisation of geography names.

Spark has no Unicode normalisation function, so composing accents (NFC) runs
in a vectorised pandas UDF. It is only applied to the distinct spellings left
after aggregation, never to raw rows.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")


def tidy(name: str | None) -> str | None:
    """NFC composition, trimmed, inner white-space runs collapsed to one space."""
    if name is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFC", name).strip())


def fold(name: str | None) -> str | None:
    """The comparison form of a name: :func:`tidy` then case folding (and NFC again)."""
    t = tidy(name)
    return None if t is None else unicodedata.normalize("NFC", t.casefold())


def _name_udf(casefold: bool):
    """A vectorised UDF applying :func:`tidy` (or :func:`fold`).

    The body is self-contained, so executors need nothing but the standard
    library to run it.
    """

    def convert(names: pd.Series) -> pd.Series:
        import re as _re
        import unicodedata as _ud

        spaces = _re.compile(r"\s+")

        def one(name):
            t = spaces.sub(" ", _ud.normalize("NFC", name).strip())
            return _ud.normalize("NFC", t.casefold()) if casefold else t

        return names.map(one, na_action="ignore")

    return pandas_udf(convert, StringType())


def name_forms(col: str):
    """Columns ``spelling`` (tidy form) and ``normal`` (folded form) of a name column."""
    return [_name_udf(False)(F.col(col)).alias("spelling"), _name_udf(True)(F.col(col)).alias("normal")]
