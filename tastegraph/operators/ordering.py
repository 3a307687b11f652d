"""Running ordinals that stay parallel when one key holds a large share of rows.

A window partitioned by user alone puts all of a heavy user's rows in one
task. Here the ordinal is built in two levels: rows are counted per (key,
time bucket) with a map-side combined aggregate, a small window over those
counts gives each bucket its starting offset, and the final row_number runs
per (key, bucket). The largest task then holds one bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def running_ordinal(df: DataFrame, keys: list[str], ts: str, tie: str, name: str = "n",
                    bucket: str = "hour", descending: bool = False) -> DataFrame:
    """Add ``name``: the 1-based position of each row among its key's rows.

    Rows are ordered by ``ts`` (newest first when ``descending``) then by
    ``tie`` ascending within each key; ``bucket`` is a ``date_trunc`` unit used
    to split heavy keys (it must only coarsen ``ts``).
    """
    b = "_bucket"
    x = df.withColumn(b, F.date_trunc(bucket, F.col(ts)))
    counts = x.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_c"))
    border = F.col(b).desc() if descending else F.col(b)
    before = Window.partitionBy(*keys).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, b, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    tord = F.col(ts).desc() if descending else F.col(ts)
    within = Window.partitionBy(*keys, b).orderBy(tord, F.col(tie))
    return (x.join(offsets, [*keys, b])
            .withColumn(name, (F.col("_off") + F.row_number().over(within)).cast("long"))
            .drop(b, "_off"))


def running_totals(df: DataFrame, keys: list[str], order: str, cols: list[str], span: int = 512,
                   next_name: str = "next_order") -> DataFrame:
    """Replace ``cols`` by their running totals per key in ``order``, and add the next order value.

    ``order`` is an integer column unique within each key. Rows are grouped
    into spans of ``span`` consecutive order values: span totals are combined
    map-side, a window over a key's spans (one row per span) gives each span
    its starting offset and the first order value of the following span, and
    the running sum and next value inside a span come from a window over that
    span alone. The largest task holds one span of one key.
    """
    sp = "_span"
    x = df.withColumn(sp, F.floor(F.col(order) / F.lit(span)).cast("long"))
    tot = x.groupBy(*keys, sp).agg(*[F.sum(c).alias(f"_t_{c}") for c in cols], F.min(order).alias("_first"))
    over = Window.partitionBy(*keys).orderBy(sp)
    before = over.rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select(*keys, sp, *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols],
                      F.lead("_first").over(over).alias("_next_span_first"))
    within = Window.partitionBy(*keys, sp).orderBy(order)
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    j = x.join(offs, [*keys, sp])
    out = j.select(*[c for c in df.columns if c not in cols],
                   *[(F.col(f"_o_{c}") + F.sum(c).over(upto)).alias(c) for c in cols],
                   F.coalesce(F.lead(order).over(within), F.col("_next_span_first")).alias(next_name))
    return out


def running_last(df: DataFrame, keys: list[str], ts: str, tie: str, cols: list[str],
                 bucket: str = "hour") -> DataFrame:
    """Replace each of ``cols`` by its last non-null value so far within the key.

    Rows are ordered by ``ts`` then ``tie``. The last value of each column in
    every (key, ``bucket`` of ``ts``) is found with a map-side combined
    ``max_by``, carried across a key's buckets by a small window (one row per
    bucket), and completed by a window over the rows of one bucket, so the
    largest task holds one bucket of one key.
    """
    b = "_bucket"
    x = df.withColumn(b, F.date_trunc(bucket, F.col(ts)))
    order = F.struct(F.col(ts), F.col(tie))
    per = x.groupBy(*keys, b).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(f"_l_{c}") for c in cols])
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = per.select(*keys, b, *[F.last(f"_l_{c}", ignorenulls=True).over(before).alias(f"_c_{c}") for c in cols])
    upto = Window.partitionBy(*keys, b).orderBy(F.col(ts), F.col(tie)).rowsBetween(Window.unboundedPreceding, 0)
    j = x.join(carried, [*keys, b])
    return j.select(*[c for c in df.columns if c not in cols],
                    *[F.coalesce(F.last(c, ignorenulls=True).over(upto), F.col(f"_c_{c}")).alias(c) for c in cols])
