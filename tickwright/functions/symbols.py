"""Ticker normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_symbol(col: Column | str) -> Column:
    """Trim surrounding white space and upper-case a ticker.

    Requests, split records and attempt logs write the same ticker with
    different case and padding; every comparison goes through this.
    """
    return F.upper(F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", ""))
