"""Finding benchmark passages inside documents.

Each benchmark item is compared with document windows of its own length.
Windows and items carry 64-bit SimHash fingerprints of their five-word
shingles.  A multi-index over eight blocks of eight bits returns every item
whose fingerprint lies within the radius: if two fingerprints differ in at
most 23 bits, some block differs in at most two.  An exact comparison of
shingle counts then decides.

Only windows that hold at least one shingle of some item are fingerprinted,
and only items that share a shingle with the text are looked up; all others
have similarity 0.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.textbytes import SHINGLE_WORDS, shingles, span_hashes, text_buffer, text_slices, words
from ledgerhouse.sources.tables import read_table

RADIUS = 23
#: Pairs of window and item that are compared at a time.
COMPARED = 1 << 23
THRESHOLD_PERCENT = 75
#: Characters of benchmark text that one pass over the documents looks for; a larger benchmark takes more passes.
PASS_CHARS = 20_000_000

_U = np.uint64
_BITS = np.arange(64, dtype=np.uint64)
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def _signs(hashes):
    """+1 or -1 for each bit of each hash."""
    return ((hashes[:, None] >> _BITS) & _U(1)).astype(np.int32) * 2 - 1


def _fingerprints(sums):
    """Eight bytes a row: the sign of each summed bit."""
    return np.packbits(sums > 0, axis=1)


class ItemIndex:
    """Benchmark items by shingle, length and fingerprint block."""

    def __init__(self, item_ids, item_shingles, size):
        self.size, self.ids, self.shingles = size, np.array(item_ids), item_shingles
        self.lengths = np.array([len(s) for s in item_shingles])
        owners = np.repeat(np.arange(len(item_shingles)), self.lengths)
        every = np.concatenate(item_shingles)
        order = np.argsort(every, kind="stable")
        self.every, self.owners = every[order], owners[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[every & _U(len(self.seen) - 1)] = True
        self.prints = _fingerprints(np.array([_signs(s).sum(axis=0) for s in item_shingles]))
        self.counts = [dict(zip(*(x.tolist() for x in np.unique(s, return_counts=True)))) for s in item_shingles]

    def hits(self, hashes):
        """Positions of item shingles."""
        maybe = np.flatnonzero(self.seen[hashes & _U(len(self.seen) - 1)])
        at = np.minimum(np.searchsorted(self.every, hashes[maybe]), len(self.every) - 1)
        return maybe[self.every[at] == hashes[maybe]]

    def matches(self, hashes, hits):
        """{item: highest similarity} over all windows of one text that reach the threshold."""
        low, high = np.searchsorted(self.every, hashes[hits], "left"), np.searchsorted(self.every, hashes[hits], "right")
        owners = np.unique(np.concatenate([self.owners[a:b] for a, b in set(zip(low.tolist(), high.tolist()))]))
        found, n = {}, len(hashes)
        first, last = hits[0], hits[-1] + 1
        for length in np.unique(self.lengths[owners]).tolist():
            begin = max(0, first - length + 1)
            piece = hashes[begin : min(n, last + length - 1)]
            width = min(length, len(piece))
            near = np.zeros(len(piece) + 1, np.int64)
            near[hits - begin + 1] = 1
            near = near.cumsum()
            starts = np.flatnonzero(near[width:] > near[: len(near) - width])
            items = owners[self.lengths[owners] == length]
            run = min(4096, COMPARED // len(items) + 1)
            # Runs of neighbouring windows, cut where the next is far off or a run grows long.
            far = np.flatnonzero(np.diff(starts) > width) + 1
            for some in np.split(starts, np.union1d(far, np.arange(run, len(starts), run))):
                self._compare(piece, some, width, items, found)
        return found

    def _compare(self, piece, starts, width, items, found):
        base = starts[0]
        piece = piece[base : starts[-1] + width]
        sums = np.zeros((len(piece) + 1, 64), np.int32)
        np.cumsum(_signs(piece), axis=0, out=sums[1:])
        starts = starts - base
        prints = _fingerprints(sums[starts + width] - sums[starts])
        close = np.zeros((len(starts), len(items)), bool)
        for k in range(8):
            close |= _ONES[prints[:, k, None] ^ self.prints[items, k]] <= RADIUS // 8
        window, item = np.nonzero(close)
        bits = _ONES[prints[window] ^ self.prints[items[item]]].sum(axis=1)
        for w, i in zip(starts[window[bits <= RADIUS]].tolist(), items[item[bits <= RADIUS]].tolist()):
            counts, shared = dict(self.counts[i]), 0
            for h in piece[w : w + width].tolist():
                if counts.get(h, 0):
                    counts[h] -= 1
                    shared += 1
            union = width + int(self.lengths[i]) - shared
            if 100 * shared >= THRESHOLD_PERCENT * union:
                found[i] = max(found.get(i, 0.0), shared / union)


def item_indexes(item_ids, texts):
    """One index for items of five words or more, and one for each shorter length."""
    data, starts, ends, first = words(*text_buffer(pa.array(texts, pa.large_string())))
    hashed, sizes = span_hashes(data, starts, ends), {}
    for i, a, b in zip(item_ids, first[:-1], first[1:]):
        if b > a:
            sizes.setdefault(min(SHINGLE_WORDS, int(b - a)), []).append((i, shingles(hashed[a:b])))
    return [ItemIndex(*zip(*items), size) for size, items in sizes.items()]


def _searched(indexes, batches):
    """(rows, {item_id: highest similarity} of each) of some rows with a ``text`` at a time."""
    for batch, data, offsets in text_slices(batches):
        lower, starts, ends, first = words(data, offsets)
        hashed = span_hashes(lower, starts, ends)
        found = [{} for _ in range(batch.num_rows)]
        for index in indexes:
            if len(hashed) < index.size:
                continue
            # Shingles over the whole slice; those that cross into the next text are passed over.
            every = shingles(hashed, index.size)
            hits = index.hits(every)
            text = np.searchsorted(first, hits, "right") - 1
            inside = hits + index.size <= first[text + 1]
            hits, text = hits[inside], text[inside]
            for t in np.unique(text):
                own = every[first[t] : first[t + 1] - index.size + 1]
                best = index.matches(own, hits[text == t] - first[t])
                found[t].update({int(index.ids[i]): s for i, s in best.items()})
        yield batch, found


def _found(indexes):
    def run(batches):
        for batch, found in _searched(indexes.value, batches):
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "item_ids": pa.array([sorted(f) for f in found], pa.list_(pa.int64())),
                    "similarity": pa.array([max(f.values(), default=0.0) for f in found], pa.float64()),
                }
            )

    return run


def _without_items(indexes):
    def run(batches):
        for batch, found in _searched(indexes.value, batches):
            yield batch.filter(pa.array([not f for f in found], pa.bool_()))

    return run


def shared_indexes(benchmark: DataFrame, pass_chars: int = PASS_CHARS):
    """The benchmark's items as indexes that every task can read, for one pass over the documents after another."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = int(chars // pass_chars) + 1
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        yield spark.sparkContext.broadcast(item_indexes([r.item_id for r in part], [r.text for r in part]))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, pass_chars: int = PASS_CHARS) -> DataFrame:
    """(doc_id, leaked, item_ids, similarity) for every document.

    ``item_ids`` lists the benchmark items of which the text holds a window
    with weighted Jaccard similarity 0.75 or more, weights being shingle
    counts; ``similarity`` is the highest, 0 without any.  An item with fewer
    than five words is one shingle.  Items without words, and rows without an
    ``item_id``, match nothing; NULL and empty texts hold nothing.
    """
    texts, schema = docs.select("doc_id", "text"), "doc_id long, item_ids array<long>, similarity double"
    parts = [texts.mapInArrow(_found(indexes), schema) for indexes in shared_indexes(benchmark, pass_chars)]
    found = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            found = found.union(part)
        found = found.groupBy("doc_id").agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"), F.max("similarity").alias("similarity")
        )
    return found.select("doc_id", (F.size("item_ids") > 0).alias("leaked"), "item_ids", "similarity")


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return benchmark_leaks(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def drop_leaked(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, pass_chars: int = PASS_CHARS) -> DataFrame:
    """The documents without benchmark passages; no text moves between tasks."""
    for indexes in shared_indexes(benchmark, pass_chars):
        docs = docs.mapInArrow(_without_items(indexes), docs.schema)
    return docs
