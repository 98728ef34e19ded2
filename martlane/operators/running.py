"""Running maxima along a key's history, without one task per key.

The history of each key is cut into slices.  Maxima of whole slices are carried
from slice to slice, and only the rows of one slice are put in order together,
so a key that holds a large share of all rows is spread over its slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(rows: DataFrame, keys: list[str], order: list[str], part: Column, columns: list[str]) -> DataFrame:
    """``rows`` with each of ``columns`` replaced by its maximum over the key's rows up to and including each one.

    ``part`` is the slice of a row; it must not fall along ``order``.  Nulls are
    passed over.  Rows with a null key get the maxima of no other row.
    """
    sliced = rows.withColumn("_part", part)
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(*keys, "_part").agg(*[F.max(c).alias(c) for c in columns])
    carried = totals.select(*keys, "_part", *[F.max(c).over(earlier).alias(f"_before_{c}") for c in columns])
    inside = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    own = sliced.withColumns({c: F.max(c).over(inside) for c in columns})
    found = own.join(carried, [*keys, "_part"], "left")
    return found.withColumns({c: F.greatest(c, f"_before_{c}") for c in columns}).select(*rows.columns)
