"""Removing blocks of lines that an earlier document already holds.

Every line that several documents share names one earlier document to compare
with: the first that holds it.  Each such pair is aligned with a patience
diff over line hashes, and blocks of aligned lines go from the later document.
A line shared by very many documents gives each of them one partner, never
all pairs, so no line has to be left out for being frequent.

One alignment misses passages that moved or that a document holds twice, and
blocks of short lines that only another document holds together.  So the shortest
runs of lines that are long enough to go are also looked up among those of all
earlier documents, wherever they stand there.
"""

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.textbytes import mix, powers
from ledgerhouse.sources.scratch import stored
from ledgerhouse.sources.tables import read_table

#: Aligned blocks with fewer characters stay: short lines such as "Yes." repeat by chance.
MIN_BLOCK_CHARS = 40


def _anchors(a, b, i0, i1, j0, j1):
    """Lines unique in both ranges, as the longest run of (i, j) that rises on both sides."""
    once_a, once_b = Counter(a[i0:i1]), Counter(b[j0:j1])
    at_a = {x: i for i, x in enumerate(a[i0:i1], i0) if once_a[x] == 1 and once_b[x] == 1}
    pairs = [(at_a[x], j) for j, x in enumerate(b[j0:j1], j0) if x in at_a]
    tops, ends, back = [], [], []
    for k, (i, _) in enumerate(pairs):
        at = bisect_left(tops, i)
        back.append(ends[at - 1] if at else -1)
        tops[at:], ends[at:] = ([i], [k]) if at == len(tops) else ([i, *tops[at + 1 :]], [k, *ends[at + 1 :]])
    found, k = [], ends[-1] if ends else -1
    while k >= 0:
        found.append(pairs[k])
        k = back[k]
    return found[::-1]


def patience_matches(a, b):
    """(i, j) pairs of equal items of two lists, aligned by patience diff, in order."""
    matches, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i0, i1, j0, j1 = todo.pop()
        while i0 < i1 and j0 < j1 and a[i0] == b[j0]:
            matches.append((i0, j0))
            i0, j0 = i0 + 1, j0 + 1
        while i0 < i1 and j0 < j1 and a[i1 - 1] == b[j1 - 1]:
            i1, j1 = i1 - 1, j1 - 1
            matches.append((i1, j1))
        if i0 < i1 and j0 < j1 and (anchors := _anchors(a, b, i0, i1, j0, j1)):
            cuts = [*anchors, (i1, j1)]
            # Each gap starts at its anchor, which the first loop above matches.
            todo += [(i0, cuts[0][0], j0, cuts[0][1])] + [(i, k, j, m) for (i, j), (k, m) in zip(cuts, cuts[1:])]
    return sorted(matches)


def repeated_positions(earlier, later, sizes, min_chars=MIN_BLOCK_CHARS):
    """Positions of ``later`` in aligned blocks of at least ``min_chars`` characters."""
    gone, block = [], []
    for i, j in [*patience_matches(earlier, later), (-1, -1)]:
        if block and (i, j) != (block[-1][0] + 1, block[-1][1] + 1):
            if sum(sizes[m] for _, m in block) >= min_chars:
                gone += [m for _, m in block]
            block = []
        block.append((i, j))
    return gone


def _aligned(min_chars):
    def run(batches):
        for batch in batches:
            earlier, later, sizes, places = (batch.column(c).to_pylist() for c in ("earlier", "later", "sizes", "places"))
            gone = [np.array(p, np.int32)[repeated_positions(*x, min_chars)] for *x, p in zip(earlier, later, sizes, places)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "gone": pa.array(gone, pa.list_(pa.int32()))})

    return run


def shortest_runs(texts, sizes, min_chars=MIN_BLOCK_CHARS):
    """(starts, ends) of the runs of lines within one text that reach ``min_chars`` and would not without their first or last line.

    ``texts`` numbers the text of each line.  Every line of a longer run is in one of the shortest runs inside it.
    """
    total, n = np.r_[0, np.cumsum(sizes, dtype=np.int64)], len(sizes)
    least = max(min_chars, 1)
    ends = np.searchsorted(total, total[:-1] + least)
    starts = np.searchsorted(total, total[1:] - least, "right") - 1
    runs = np.concatenate([np.stack([np.arange(n), ends]), np.stack([starts, np.arange(n) + 1])], axis=1)
    runs = runs[:, (runs[0] >= 0) & (runs[1] <= n)]
    runs = runs[:, texts[runs[0]] == texts[runs[1] - 1]]
    return np.divmod(np.unique(runs[0] * (n + 1) + runs[1]), n + 1)


def _runs(min_chars):
    def run(batches):
        for batch in batches:
            lists = batch.column("lines")
            texts = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            place, line, size = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
            starts, ends = shortest_runs(texts, size, min_chars)
            up, down = powers(len(line) + 1)
            total = np.zeros(len(line) + 1, np.uint64)
            np.cumsum(mix(line.view(np.uint64)) * up[:-1], out=total[1:])
            count = ends - starts
            keys = mix((total[ends] - total[starts]) * down[starts] + count.astype(np.uint64))
            cuts = np.r_[0, count.cumsum()]
            places = place[np.arange(cuts[-1]) + np.repeat(starts - cuts[:-1], count)]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(texts[starts])),
                    "run": pa.array(keys.view(np.int64)),
                    "gone": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(places, pa.int32())),
                }
            )

    return run


def _held_earlier(each: DataFrame, key: str) -> DataFrame:
    """The rows whose key an earlier document has too, with the ``first`` that has it."""
    first = each.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return each.join(first.drop("last"), key).where("doc_id > first")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_BLOCK_CHARS) -> DataFrame:
    """(doc_id, gone): the line numbers, from 0, that repeat blocks of earlier documents; documents without any are left out."""
    lines = F.transform(F.split("text", "\n"), lambda x: F.trim(F.regexp_replace(x, r"^\s+|\s+$", "")))
    numbered = F.transform(lines, lambda x, i: F.struct(i.alias("place"), F.xxhash64(x).alias("line"), F.length(x).alias("size")))
    hashed = stored(docs.select("doc_id", F.filter(numbered, lambda x: x["size"] > 0).alias("lines")))

    each = hashed.select("doc_id", F.explode("lines.line").alias("line"))
    pairs = stored(_held_earlier(each, "line").select("doc_id", "first").distinct())

    later = pairs.join(hashed, "doc_id").select(
        "doc_id", "first", F.col("lines.line").alias("later"), F.col("lines.size").alias("sizes"), F.col("lines.place").alias("places")
    )
    both = later.join(hashed.select(F.col("doc_id").alias("first"), F.col("lines.line").alias("earlier")), "first").drop("first")
    aligned = both.mapInArrow(_aligned(min_chars), "doc_id long, gone array<int>")
    runs = hashed.mapInArrow(_runs(min_chars), "doc_id long, run long, gone array<int>")
    found = aligned.union(_held_earlier(runs, "run").select("doc_id", "gone"))
    return found.where(F.size("gone") > 0).groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone"))


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_BLOCK_CHARS) -> DataFrame:
    """(doc_id, n_lines, n_removed, text) for every document, ``text`` without the blocks of lines that an earlier one holds.

    Earlier means a smaller ``doc_id``, which must be unique.  Lines are
    compared without white space at their ends; blank lines never match.
    Whatever repeats is judged on the texts as given, so the first document
    that holds a line always keeps it.  A NULL text stays NULL with no lines.
    """
    docs = docs.select("doc_id", "text")
    cut = docs.join(repeated_lines(docs, min_chars), "doc_id", "left")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return cut.select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed"),
        text.alias("text"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table without lines that earlier documents hold."""
    return without_repeated_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with repeated lines removed; those of which nothing is left go."""
    cut = without_repeated_lines(docs).withColumnsRenamed({"text": "_text", "n_removed": "_removed"}).select("doc_id", "_text", "_removed")
    rest = docs.join(cut, "doc_id").where(r"_removed = 0 OR _text RLIKE '\\S'")
    changed = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_removed") > 0, F.length("_text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return rest.withColumns(changed).select(*docs.columns)
