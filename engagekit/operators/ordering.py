"""Order statistics that stay distributed when one group is huge.

A window partitioned by brand sorts the whole brand in one task. When one
brand holds a third of all posts that task becomes the job. The helpers here
range-partition on (group keys, sort keys) instead, so a hot group is split
across many tasks, and then restore each row's place in its group from a
small per-partition count table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.session import stored


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def group_positions(df: DataFrame, keys: list[str], order: list[Column],
                    pos_col: str = "pos") -> DataFrame:
    """Add ``pos``: the 1-based place of each row within its key group in ``order``.

    ``order`` holds sort expressions (``F.col(x).desc_nulls_last()`` ...). Rows
    that tie on every sort expression get consecutive places in an unspecified
    order, so add tie-breakers where the order must be total.

    Plan: one range exchange over (keys, order) -- a hot group spreads over
    many partitions -- a sort within partitions, and a join to a table with one
    row per (group, partition) holding the group's running offset.
    """
    sort_keys = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ranged = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # Each range exchange samples its own bounds, so the tagged rows are stored: the
    # counts and the rows must come from the same exchange.
    tagged = stored(ranged
                    .withColumn("_part", F.spark_partition_id())
                    .withColumn("_rid", F.monotonically_increasing_id()), "positions")
    counts = (tagged.groupBy(*keys, "_part")
              .agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_cnt")))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    offsets = offsets.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                             F.col("_part").alias("_k_part"), "_first", "_offset")
    cond = reduce(lambda a, b: a & b,
                  [tagged[k].eqNullSafe(offsets[f"_k_{k}"]) for k in keys]
                  + [tagged["_part"] == offsets["_k_part"]])
    joined = tagged.join(offsets, cond, "inner")
    return (joined
            .withColumn(pos_col, (F.col("_offset") + F.col("_rid") - F.col("_first") + 1))
            .drop("_part", "_rid", "_first", "_offset", "_k_part",
                  *[f"_k_{k}" for k in keys]))


def exact_quantile(df: DataFrame, keys: list[str], value: str, q: float,
                   out_col: str = "threshold") -> DataFrame:
    """Per group, the ``q`` quantile of non-null ``value`` with linear interpolation.

    With the sorted values x1..xn: h = 1 + q (n - 1), result
    x(floor h) + (h - floor h)(x(ceil h) - x(floor h)). Groups with no value
    give no row. Exact, without gathering any group in one task: only the two
    neighbouring order statistics are pulled out of the distributed ranking.
    """
    vals = df.where(F.col(value).isNotNull()).select(*keys, value)
    sizes = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ranked = group_positions(vals, keys, [F.col(value).asc()], "_pos")
    h = F.lit(1.0) + F.lit(q) * (F.col("_n") - 1)
    with_n = ranked.join(sizes, keys)
    lo, hi = F.floor(h), F.ceil(h)
    picked = with_n.where((F.col("_pos") == lo) | (F.col("_pos") == hi))
    agg = picked.groupBy(*keys).agg(
        F.max(F.when(F.col("_pos") == lo, F.col(value))).alias("_lo"),
        F.max(F.when(F.col("_pos") == hi, F.col(value))).alias("_hi"),
        F.first("_n").alias("_n"))
    frac = h - F.floor(h)
    return agg.select(*keys, (F.col("_lo") + frac * (F.col("_hi") - F.col("_lo")))
                      .alias(out_col))


def approx_quantile(df: DataFrame, keys: list[str], value: str, q: float,
                    accuracy: int = 10000, out_col: str = "threshold") -> DataFrame:
    """Per group, an approximate ``q`` quantile from a bounded-size sketch.

    The rank error is at most n / accuracy, so 10000 keeps it within 0.01 n.
    """
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys)
            .agg(F.percentile_approx(value, q, accuracy).alias(out_col)))


def top_rows(df: DataFrame, keys: list[str], order: list[Column], k: int,
             rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each map task ships at most ``k`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
