"""Stratified Bernoulli sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.sources.scratch import stored


#: Rows that occur more often are looked up when deciding which rows the draw can keep.
_FEW = 3


def _draw(columns: list, number, seed: int):
    """The draw, from 0 to 1, of the row's copy with that number."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.to_json(F.struct(*columns)), number), 11) / F.lit(2.0**53)


def _drawn(df: DataFrame, seed: int) -> DataFrame:
    """Every row with its draw, ``_u``; equal rows are gathered and numbered."""
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    # In steps of a thousand, so that no array grows with the number of equal rows.
    blocks = counted.withColumn("_from", F.explode(F.expr("sequence(1L, _n, 1000L)")))
    each = blocks.withColumn("_i", F.explode(F.expr("sequence(_from, least(_n, _from + 999))")))
    return each.select(*df.columns, _draw(df.columns, F.col("_i"), seed).alias("_u"))


def _promising(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """The rows of which some copy may be drawn, with all their copies.

    Only hashes are shuffled to count copies, and a hash that rows share at worst lets more rows through.
    """
    row_hash = F.xxhash64(F.to_json(F.struct(*df.columns)))
    often = stored(df.groupBy(row_hash.alias("_h")).agg(F.count("*").alias("_n")).where(F.col("_n") > _FEW))
    marked = df.join(often, row_hash == F.col("_h"), "left")
    few = F.lit(False)
    for number in range(1, _FEW + 1):
        few = few | (_draw(df.columns, F.lit(number).cast("bigint"), seed) < fraction)
    return marked.where(F.col("_h").isNotNull() | few).select(*df.columns)


def stratified_sample(df: DataFrame, stratum_col: str, fraction: float, seed: int) -> DataFrame:
    """Each row kept with probability ``fraction``; a stratum whose draw came
    out empty keeps its row with the smallest draw.

    A row's draw is a hash of the seed and its own values, so a seed gives the same
    sample however the rows were joined or dealt over tasks.  Equal rows are counted and
    then numbered, and the number enters the hash, so each has a draw of its own.  Only rows that the draw can keep are
    gathered for that, and those of strata whose draw came out empty, which are small.
    """
    stratum = F.col(stratum_col)
    kept = stored(_drawn(_promising(df, fraction, seed), seed).where(F.col("_u") < fraction).select(*df.columns))
    held = kept.select(stratum.alias("_stratum")).distinct()
    empty = stored(df.select(stratum).distinct().join(held, stratum.eqNullSafe(F.col("_stratum")), "left_anti").select(stratum.alias("_stratum")))
    if empty.isEmpty():
        return kept
    rest = stored(_drawn(df.join(empty, stratum.eqNullSafe(F.col("_stratum")), "left_semi"), seed))
    least = rest.groupBy(stratum.alias("_stratum")).agg(F.min("_u").alias("_least"))
    firsts = rest.join(least, stratum.eqNullSafe(F.col("_stratum")) & (F.col("_u") == F.col("_least")), "left_semi")
    return kept.union(firsts.select(*df.columns))
