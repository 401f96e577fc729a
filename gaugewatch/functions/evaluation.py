"""Helpers to avoid repeated evaluation of Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(value: Column | str) -> Column:
    """Prevent an expression from being inlined into downstream filters. Use at the top level of a projection.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference.
    It does not inline generator output, and this generator yields exactly one row per input row.
    """
    return F.explode(F.array(value))
