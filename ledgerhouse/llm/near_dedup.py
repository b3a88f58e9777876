"""Near-duplicate documents by MinHash.

Each document's set of five-word shingles is signed with the minima of many
universal hash functions.  Signatures are cut into bands; documents that
agree on a band meet in the group of the band's smallest document, where the
whole shingle sets decide.  Verified links are joined into components by
alternating large-star and small-star steps.

With 35 bands of 5 minima, two documents at the 0.75 threshold share no band
once in about 10,000 pairs; more similar pairs are missed far less often.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.textbytes import mix, shingle_sets, text_buffer, text_slices
from ledgerhouse.operators.graph import components_of_links
from ledgerhouse.sources.scratch import stored
from ledgerhouse.sources.tables import read_table

BANDS = 35
BAND_ROWS = 5
THRESHOLD_PERCENT = 75
#: Shingles of a candidate group that are compared in one task.
GROUP_BLOCK = 1 << 20

_U = np.uint64


def hash_functions(count, seed=7):
    """Multipliers (odd) and offsets of ``count`` multiply-shift hash functions."""
    draw = np.random.default_rng(seed).integers(0, 1 << 63, (2, count), dtype=np.uint64)
    return draw[0] * _U(2) + _U(1), draw[1]


def signature(shingle_set, functions, block=2048):
    """The minimum of every hash function over the set."""
    a, b = (x[:, None] for x in functions)
    least = np.full(len(a), ~_U(0), np.uint64)
    for i in range(0, len(shingle_set), block):
        np.minimum(least, (a * shingle_set[None, i : i + block] + b).min(axis=1), out=least)
    return least >> _U(32)


def _signed(bands, rows):
    functions = hash_functions(bands * rows)
    weights = mix(np.arange(1, rows + 1, dtype=np.uint64))
    band = np.arange(bands, dtype=np.uint64)

    def run(batches):
        for batch, data, offsets in text_slices(batches):
            sets = shingle_sets(data, offsets)
            keys = [mix((signature(s, functions).reshape(bands, rows) * weights).sum(axis=1) + band) if len(s) else [] for s in sets]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_sum": pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                    "set_mix": pa.array(np.array([mix(s ^ _U(1)).sum() for s in sets], np.uint64).view(np.int64)),
                    "bands": pa.array([np.asarray(k, np.uint64).view(np.int64) for k in keys], pa.list_(pa.int64())),
                }
            )

    return run


def linked_sets(sets, centres=None, percent=THRESHOLD_PERCENT):
    """Component number of each set, where sets are linked at the similarity threshold.

    Sets are compared only while they are in different components; every
    pair of sets that end up apart has been compared, if one of them is
    among ``centres`` (by default all).
    """
    sizes = np.array([len(s) for s in sets])
    every, cuts = np.concatenate(sets), np.r_[0, sizes.cumsum()[:-1]]
    component, closed = np.arange(len(sets)), np.zeros(len(sets), bool)
    if centres is not None:
        closed[~centres] = True
    while True:
        waiting = ~closed
        if centres is None and closed[0]:
            waiting &= component != np.bincount(component).argmax()
        if not waiting.any():
            return component
        u = waiting.argmax()
        own = sets[u]
        at = np.minimum(np.searchsorted(own, every), len(own) - 1)
        shared = np.add.reduceat(own[at] == every, cuts, dtype=np.int64)
        near = 100 * shared >= percent * (sizes + len(own) - shared)
        component[np.isin(component, component[near])] = component[u]
        closed[u] = True


def _verified(group: pd.DataFrame) -> pd.DataFrame:
    """Links to the smallest document of each component; ``apart`` marks those not linked to the group's hub."""
    group = group.sort_values("doc_id", ignore_index=True)
    sets = shingle_sets(*text_buffer(pa.array(group["text"], pa.large_string())))
    centres = group["centre"].to_numpy()
    component = linked_sets(sets, None if centres.all() else centres)
    ids = group["doc_id"].to_numpy()
    root = pd.Series(ids).groupby(component).transform("min").to_numpy()
    hub = component[np.flatnonzero(ids == group["hub"].iloc[0])]
    size, apart = [len(s) for s in sets], ~np.isin(component, hub)
    return pd.DataFrame({"doc_id": ids, "root": root, "hub": group["hub"], "blocks": group["blocks"], "size": size, "apart": apart})


_LINKS = "doc_id long, root long, hub long, blocks int, size long, apart boolean"


def candidate_groups(signed: DataFrame, block: int = GROUP_BLOCK) -> DataFrame:
    """(doc_id, hub, blocks, block): documents that share a band with ``hub``, the band's smallest document.

    A large group is dealt over several blocks, each of which also gets the hub.
    """
    banded = signed.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(hubs, "band").select("doc_id", "hub", "n_shingles").distinct())
    sizes = members.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("blocks"))
    dealt = members.drop("n_shingles").join(sizes, "hub")
    own = F.array(F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    return dealt.withColumn("block", F.explode(F.when(F.col("doc_id") == F.col("hub"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own)))


def paired_blocks(found: DataFrame) -> DataFrame:
    """(doc_id, hub, blocks, lo, hi, centre): members of large groups, dealt so that each one ``apart`` meets all others.

    Those apart and those linked to the hub get blocks of their own, no larger than before.  Two blocks
    (lo, hi) meet at a time, of which ``lo`` holds members apart, the ``centre``.
    """
    rest = found.where("blocks > 1 AND doc_id <> hub")
    share = lambda some: F.ceil(F.sum(F.when(some, F.col("size")).otherwise(0)) * F.first("blocks") / F.sum("size")).cast("int")
    shares = rest.groupBy("hub").agg(share(F.col("apart")).alias("n_apart"), share(~F.col("apart")).alias("n_linked")).where("n_apart > 0")
    own = F.expr("pmod(xxhash64(doc_id), IF(apart, n_apart, n_linked)) + IF(apart, 0, n_apart)").cast("int")
    others = F.expr("sequence(0, n_apart + IF(apart, n_linked, 0) - 1)")
    dealt = rest.join(shares, "hub").withColumn("own", own).withColumn("other", F.explode(others))
    lo, hi = F.least("own", "other"), F.greatest("own", "other")
    return dealt.select("doc_id", "hub", "blocks", lo.alias("lo"), hi.alias("hi"), (F.col("own") == lo).alias("centre"))


def verified_links(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc_id, root) links between documents whose whole shingle sets reach the threshold."""
    def compared(members, *block):
        # The members grow with the documents, so they are never broadcast.
        return stored(texts.join(members.hint("merge"), "doc_id").groupBy("hub", *block).applyInPandas(_verified, _LINKS))

    first = compared(groups.withColumn("centre", F.lit(True)), "block")
    # Whoever is not linked to the hub may still be linked to members of the group's other blocks.
    if first.where("apart AND blocks > 1").isEmpty():
        return first.select("doc_id", "root")
    return first.select("doc_id", "root").union(compared(paired_blocks(first), "lo", "hi").select("doc_id", "root"))


def near_duplicates(docs: DataFrame, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Needs a unique ``doc_id`` and a ``text``; other columns are ignored.
    Documents are linked when the Jaccard similarity of their shingle sets is
    0.75 or more.  A text with fewer than five words is one shingle; a NULL or
    blank text has none and is linked with nothing.  ``component_id`` is the
    smallest doc_id reachable by links; exactly that document is ``kept``.
    """
    texts = docs.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, set_sum long, set_mix long, bands array<long>"
    signed = stored(texts.mapInArrow(_signed(bands, rows), schema))
    # Equal sets need no comparison: their smallest document stands for all of them.
    same = signed.where("n_shingles > 0").groupBy("n_shingles", "set_sum", "set_mix").agg(F.min("doc_id").alias("root"))
    copies = stored(signed.join(same, ["n_shingles", "set_sum", "set_mix"]).where("doc_id <> root").select("doc_id", "root"))
    distinct = signed.join(copies, "doc_id", "left_anti")
    links = copies.union(verified_links(texts, candidate_groups(distinct)))
    components = components_of_links(links, "doc_id", "root").withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return signed.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def keep_one_of_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates of an earlier one."""
    return docs.join(near_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
