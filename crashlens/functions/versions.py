"""Natural version order as a sortable Spark expression.

A version splits into runs of digits and runs of other characters.  Digit
runs compare as numbers of any length (by digit count, then by digits, after
leading zeros are stripped), other runs by code point, and a version that is
a prefix of another sorts lower: 1.10.0 > 1.9.10 > 1.9.9 and
1.12.0-rc1 > 1.12.0.  At one position a text run sorts below a digit run.
The key is an array of structs, which Spark orders element by element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RUNS = r"(\d+|\D+)"
_LEADING_ZEROS = r"^0+(?=.)"


def version_key(version: Column | str) -> Column:
    """Sort key of a version string; NULL for a NULL version."""
    col = F.col(version) if isinstance(version, str) else version
    runs = F.regexp_extract_all(col, F.lit(_RUNS), 1)

    def element(run: Column) -> Column:
        is_digit = run.rlike("^[0-9]")
        stripped = F.regexp_replace(run, _LEADING_ZEROS, "")
        return F.struct(
            F.when(is_digit, F.lit(1)).otherwise(F.lit(0)).alias("digit"),
            F.when(is_digit, F.length(stripped)).otherwise(F.lit(0)).alias("width"),
            F.when(is_digit, stripped).otherwise(run).alias("text"),
        )

    return F.when(col.isNull(), F.lit(None)).otherwise(F.transform(runs, element))


def newest_first(version: str = "version") -> list[Column]:
    """Ordering that puts the highest version first, NULL last; raw text breaks ties."""
    return [F.desc_nulls_last(version_key(version)), F.desc_nulls_last(version)]
