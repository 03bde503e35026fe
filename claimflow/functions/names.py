"""Display names built from auditors' name arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_two(names: Column | str) -> Column:
    """Elements 1 and 2 joined by one space; NULL when either is missing.

    ``concat`` (not ``concat_ws``) keeps the NULL, so a one-element list or a
    NULL element yields NULL rather than a half name.
    """
    arr = F.col(names) if isinstance(names, str) else names
    return F.concat(F.try_element_at(arr, F.lit(1)), F.lit(" "), F.try_element_at(arr, F.lit(2)))


def full_name(given: Column | str = "given_names", family: Column | str = "family_names") -> Column:
    """Two given and two family names, four words with single spaces."""
    return F.concat(first_two(given), F.lit(" "), first_two(family))
