"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All are mergeable aggregates, so Spark computes them partially in every task
and merges the partial results after the shuffle; no group is gathered in
one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.operators.sizing import with_one_row

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# error bound is five standard deviations.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1 / accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group_cols, value: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per group, as a double."""
    return df.groupBy(*group_cols).agg(F.approx_count_distinct(value, rsd).cast("double").alias(out))


def approx_quantiles(df: DataFrame, group_cols, value: str, probs, names, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Greenwald-Khanna quantile estimates per group; each is a value of the group."""
    q = F.percentile_approx(value, list(probs), accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("amounts"), q.alias("_q")
    )
    return agg.select(*group_cols, "amounts", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with their row counts.

    Counting is a hash aggregate with map-side combining, so each task sends
    one partial count per key it saw; the shuffle carries keys, not rows,
    and a key holding a third of all rows costs no more than any other.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows").alias("_n"))
    return with_one_row(counts, total).where(F.col("approx_rows") >= F.col("_n") * F.lit(share)).drop("_n")
