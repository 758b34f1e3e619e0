"""Previous-row lookup along each key's ordered sequence, safe for hot keys.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task, so one heavily observed object would serialise the job. Here the
sequence is cut into buckets (for example the UTC day of the order column):

1. the rows of each ``(key, bucket)`` are gathered into one sorted array, in which every
   row but the first has its predecessor beside it;
2. a ``lag`` over the last rows of a key's buckets, one row each, finds the predecessor
   of each bucket's first row.

Both see bounded groups, and the result equals an unbucketed ``lag``. Both read the same
gathered arrays, so Spark reads the input and shuffles it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    key: str,
    order: str,
    carry: list[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for ``order`` and every ``carry`` column.

    ``order`` must be unique within ``key``; rows that are the first of their key get
    nulls. Rows without a key or bucket have no place in a sequence and are left out.
    """
    cols = [order] + [c for c in carry if c != order]
    rest = [c for c in df.columns if c not in (key, order)]
    days = (
        df.select(key, bucket.alias("_bucket"), F.struct(order, *rest).alias("_row"))
        .groupBy(key, "_bucket")
        .agg(F.array_sort(F.collect_list("_row")).alias("_rows"))
        # Said here, as the join below would say it for one side only, and both must stay alike.
        .where(F.col(key).isNotNull() & F.col("_bucket").isNotNull())
    )
    before = F.lag(F.element_at("_rows", -1)).over(Window.partitionBy(key).orderBy("_bucket"))
    ends = days.select(key, "_bucket", before.alias("_before"))
    previous = F.concat(F.array("_before"), F.slice("_rows", F.lit(1), F.size("_rows") - 1))
    rows = days.join(ends, [key, "_bucket"]).select(key, F.explode(F.arrays_zip("_rows", previous.alias("_previous"))).alias("_pair"))
    return rows.select(
        *[F.col(c) if c == key else F.col(f"_pair._rows.{c}").alias(c) for c in df.columns],
        *[F.col(f"_pair._previous.{c}").alias(prefix + c) for c in cols],
    )
