"""Words and word hashes of a text column, as built-in Spark functions.

Each function expects array columns to be columns of the input DataFrame, not
expressions: Spark then computes an array once per row, not once per element.
For the same reason such arrays are exploded with the outer variants, as Spark
would otherwise compute them once more in a filter for empty arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def words(text: str, separators: str = SPACES) -> Column:
    """Runs of characters of a text column other than the separators; none for null."""
    marks = "".join(f"\\{c}" if c in PUNCTUATION else c for c in separators)
    inner = F.btrim(F.col(text), F.lit(separators))
    return F.when(inner > "", F.split(inner, f"[{marks}]+")).otherwise(F.array().cast("array<string>"))


def run_hashes(array: str, *places: int) -> Column:
    """Hash of each element with those at the given places after it; the last ones lack some of them."""
    return F.transform(array, lambda _, i: F.xxhash64(*(F.get(array, i + p) for p in places)))
