"""Column expressions that turn raw category values into labels."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MISSING_TOKEN = "NA"


def fill_missing(col: Column | str, token: str = MISSING_TOKEN) -> Column:
    """``token`` where the value is NULL or exactly the empty string, else the value.

    White space, case and Unicode form are kept as they are: only a value that
    is missing altogether is replaced. A real value equal to ``token`` merges
    with the missing ones, which is why the token is a parameter.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(token))


@F.pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC) of each value; NULL stays NULL.

    Spark has no built-in normaliser, so this runs as an Arrow-batched pandas
    function; callers apply it to distinct labels, not to every row.
    """
    return values.str.normalize("NFC")


def clean_label(col: Column | str, token: str = MISSING_TOKEN) -> Column:
    """The label a value gets once Unicode form, case and padding are ignored.

    NFC first (a decomposed accent equals the composed one), then lower case,
    then spaces trimmed from both ends; a value left empty becomes ``token``,
    and ``token`` itself (the missing label) stays as it is.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(token), F.lit(token)).otherwise(fill_missing(F.trim(F.lower(nfc(c))), token))
