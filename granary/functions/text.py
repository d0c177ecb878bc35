"""Text repair and name normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_LATIN1_ONLY = "^[\\x{0000}-\\x{00FF}]*$"
_EDGE_SPACE = "^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$"


def repair_text(c: Column) -> Column:
    """Undo UTF-8 text that was decoded as latin-1 ('KanlÃ©' → 'Kanlé').

    Applies only when every character is at most U+00FF and its latin-1 bytes are valid
    UTF-8; otherwise the input is returned. Idempotent on already repaired text.
    """
    decoded = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    return (F.when(c.isNull(), F.lit(None))
            .when(c.rlike(_LATIN1_ONLY), F.coalesce(decoded, c))
            .otherwise(c))


def strip_spaces(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def repair_label(c: Column) -> Column:
    return strip_spaces(repair_text(c))


@F.pandas_udf(StringType())
def _ascii(names: pd.Series) -> pd.Series:
    return names.map(lambda s: unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode(),
                     na_action="ignore")


def normalize_name(c: Column) -> Column:
    """NFKD, delete non-ASCII, lower-case, non-alphanumeric runs to one space, trim.

    'Sèmè-Kpodji' → 'seme kpodji'; "N'Dali" → 'n dali'. For names of areas, which are few:
    Spark has no function for the decomposition. A name without any letter gives NULL, so
    such names match nothing.
    """
    out = F.trim(F.regexp_replace(F.lower(_ascii(c)), "[^a-z0-9]+", " "))
    return F.when(out != "", out)
