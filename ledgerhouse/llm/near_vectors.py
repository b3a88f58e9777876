"""Near-duplicate embeddings by random-hyperplane hashing.

Signs of projections on random hyperplanes give each vector one bucket in
each of several tables.  Inside a bucket all cosines are computed exactly and
only counts and spanning links leave the task, never the pairs.  A pair
that meets in several tables counts in the first.  Large buckets are dealt in
pairs of blocks over many tasks.

The number of bits grows with the logarithm of the number of vectors, so that
buckets stay small, and the number of tables follows from it: two vectors right at the
threshold miss each other in all tables once in about 10,000 pairs, at every size.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.operators.graph import components_of_links
from ledgerhouse.sources.scratch import stored
from ledgerhouse.sources.tables import read_table

THRESHOLD = 0.95
#: Chance that a pair right at the threshold meets in no table.
MISSED = 1e-4
#: Unrelated vectors that share a bucket by chance, at most, and the bits of small tables.
BY_CHANCE = 64
LEAST_BITS = 14
#: Vectors of one bucket that are compared at once, and rows of many buckets that one task call takes.
BUCKET_BLOCK = 1024
ROWS_PER_CALL = 20_000


def tables_and_bits(rows, threshold=THRESHOLD, missed=MISSED):
    """How many tables of how many bits find pairs at ``threshold`` among ``rows`` vectors, all but a part ``missed``."""
    bits = max(LEAST_BITS, math.ceil(math.log2(max(rows, 1) / BY_CHANCE)))
    # Each plane parts two vectors with a chance of their angle over pi.
    met = (1 - math.acos(threshold) / math.pi) ** bits
    return (max(1, round(math.log(missed) / math.log1p(-met))) if met < 1 else 1), bits


def bucket_keys(vectors, tables, bits, seed=11):
    """(rows, tables) bucket numbers: the signs of ``bits`` projections per table."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], tables * bits))
    signs = (vectors @ planes >= 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits))


def unit_rows(column):
    """Vectors of equal length as unit rows in double precision.

    Dividing by the largest component first keeps squares in range.
    """
    x = np.array(column.tolist(), np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _buckets(tables, bits):
    def run(frames):
        for frame in frames:
            out = []
            for dim, part in frame.groupby(frame["vector"].str.len()):
                keys = bucket_keys(unit_rows(part["vector"]), tables, bits)
                out.append(pd.DataFrame({"vec_id": part["vec_id"].to_numpy(), "dim": dim, "buckets": keys.tolist()}))
            if out:
                yield pd.concat(out)

    return run


def _components(near):
    """The smallest row number that each row reaches in a symmetric matrix of links."""
    label = np.arange(len(near))
    while True:
        least = np.minimum(label, np.where(near, label, len(near)).min(axis=1))
        least = np.minimum(least, least[least])
        if (least == label).all():
            return label
        label = least


def _compared(tables, bits, threshold):
    def bucket(table, lo, hi, ids, copies, block, unit, keys):
        near = unit @ unit.T >= threshold
        np.fill_diagonal(near, False)
        if lo != hi:
            near &= block[:, None] != block[None, :]
        root, new = ids[_components(near)], near
        for t in range(table):
            new = new & (keys[:, None, t] != keys[None, :, t])
        return pd.DataFrame({"vec_id": ids, "links": new @ copies, "root": root})

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"vec_id": [], "links": [], "root": []}, dtype=np.int64)]
        for _, same in frame.groupby("dim"):
            same = same.sort_values(["table", "bucket", "lo", "hi", "vec_id"], ignore_index=True)
            unit = unit_rows(same["vector"])
            keys = bucket_keys(unit, tables, bits)
            cols = {c: same[c].to_numpy() for c in ("table", "lo", "hi", "vec_id", "copies", "block", "bucket")}
            group = np.stack([cols[c] for c in ("table", "bucket", "lo", "hi")])
            cuts = np.r_[0, np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1, len(same)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b - a > 1:
                    own = (cols[c][a:b] for c in ("vec_id", "copies", "block"))
                    out.append(bucket(cols["table"][a], cols["lo"][a], cols["hi"][a], *own, unit[a:b], keys[a:b]))
        found = pd.concat(out)
        return found[(found["links"] > 0) | (found["root"] != found["vec_id"])]

    return run


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = THRESHOLD, missed: float = MISSED, block: int = BUCKET_BLOCK
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    Needs a unique ``vec_id`` and an ``embedding`` array; other columns are
    ignored.  Vectors with cosine ``threshold`` or more in double precision
    are linked; equal vectors are.  Vectors that are NULL, empty or zero, or hold
    NULL or non-finite components, link with nothing, and so do vectors of different
    lengths.  A pair right at the threshold is missed with a chance of ``missed``, closer ones less often.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(sound, vector).alias("vector"))

    # Equal vectors are one class with a count, so that copies never meet in a bucket.
    whole = rows.where("vector IS NOT NULL")
    classes = stored(whole.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    member = whole.join(classes.select("vector", F.col("vec_id").alias("class"), "copies"), "vector").drop("vector")

    tables, bits = tables_and_bits(classes.count(), threshold, missed)
    signed = classes.select("vec_id", "vector").mapInPandas(_buckets(tables, bits), "vec_id long, dim int, buckets array<long>")
    placed = stored(signed.select("vec_id", "dim", F.posexplode("buckets").alias("table", "bucket")))
    place = ["dim", "table", "bucket"]
    shared = placed.groupBy(*place).agg(F.count("*").alias("n")).where("n > 1")
    shared = shared.select(*place, F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")
    dealt = placed.join(shared, place).withColumn("block", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = stored(dealt.select("vec_id", *place, "block", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi")))

    calls = int(dealt.count() // ROWS_PER_CALL) + 1
    call = F.pmod(F.xxhash64(*place, "lo", "hi"), F.lit(calls)).alias("call")
    found = stored(
        dealt.join(classes, "vec_id").groupBy(call).applyInPandas(_compared(tables, bits, threshold), "vec_id long, links long, root long")
    )

    links = found.groupBy(F.col("vec_id").alias("class")).agg(F.sum("links").alias("links"))
    components = components_of_links(found, "vec_id", "root").withColumnRenamed("node", "class")
    linked = member.join(links, "class", "left").join(components, "class", "left").select(
        "vec_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "class").alias("component_id"),
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components over the whole ``embeddings`` table."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
