"""Names that differ by a small slip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WITHOUT_ONE = "transform(sequence(1, length({0})), i -> concat(substring({0}, 1, i - 1), substring({0}, i + 1)))"


def within_two_edits(left: DataFrame, right: DataFrame, a: str, b: str) -> DataFrame:
    """Pairs of non-empty texts ``a`` and ``b`` at most two insertions, deletions or replacements apart, with their ``distance``.

    Two such texts become equal when each loses at most two characters, so
    they meet in a plain equality join over the texts that remain; the edit distance then decides.
    """
    one = _WITHOUT_ONE.format("_text")
    two = f"flatten(transform(filter({one}, x -> x <> ''), x -> {_WITHOUT_ONE.format('x')}))"

    def shortened(df, column):
        texts = df.select(F.col(column).alias("_text")).where("_text <> ''").distinct()
        return texts.select(F.col("_text").alias(column), F.explode(F.expr(f"array_distinct(concat(array(_text), {one}, {two}))")).alias("_rest"))

    pairs = shortened(left, a).join(shortened(right, b), "_rest").select(a, b).distinct()
    return pairs.withColumn("distance", F.levenshtein(a, b)).where("distance <= 2")
