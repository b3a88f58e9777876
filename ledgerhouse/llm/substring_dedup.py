"""Removing long byte strings that occur more than once in a corpus.

Every 400-byte window is filed under the smallest hash among its 32-byte
strings, so equal windows share a key wherever they start.  Runs of windows
under one key form a stretch of text.  Only stretches whose key occurs more than once
travel, and of many equal ones just two.  A task indexes the stretches it is dealt by a
Burrows-Wheeler transform and finds common prefixes by breadth-first backward
extension: borders between suffixes with a common prefix of length n lead to those of
length n + 1, and the search stops at the minimum length.  Suffixes that no
border has parted by then begin with the same 400 bytes.  Should one key hold more
text than a task can index, its windows are dealt out by their whole content instead.

The symbols of the transform are strings of 50 bytes, by their hashes, that follow one another at
a distance of 50, so eight steps reach 400 bytes from every position.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.llm.textbytes import BLOCK, any_span_hashes, text_buffer, text_slices, window_hashes
from ledgerhouse.sources.scratch import stored
from ledgerhouse.sources.tables import read_table

MIN_BYTES = 400
KEY_BYTES = 32
SYMBOLS = 8
#: Bytes of text that one task call indexes, and the most that one key may bring to it.
CALL_BYTES = 8 << 20

_U = np.uint64
_TOP = ~_U(0)


def sliding_minimum(values, width):
    """The minimum of every ``width`` neighbours."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, _TOP)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def stretches(data, offsets, min_bytes=MIN_BYTES, key_bytes=KEY_BYTES, block=BLOCK):
    """Runs of windows under one key: first window, number of windows, key, hash of the bytes, whether the key's string occurs twice.

    Windows that reach into the next text belong to none.
    """
    width, out = min_bytes - key_bytes + 1, []
    for base in range(0, max(len(data) - min_bytes + 1, 0), block):
        piece = data[base : base + block + min_bytes - 1]
        hashes = window_hashes(piece, key_bytes)
        least = sliding_minimum(hashes, width)
        starts = np.arange(base, base + len(least))
        inside = starts + min_bytes <= offsets[np.searchsorted(offsets, starts, "right")]
        opens = np.r_[True, (least[1:] != least[:-1]) | ~inside[:-1]]
        here = offsets[(offsets >= base) & (offsets < base + len(least))]
        opens[here - base] = True
        first = np.flatnonzero(opens & inside)
        ends = np.r_[np.flatnonzero(opens | ~inside), len(least)]
        count = ends[np.searchsorted(ends, first, "right")] - first
        if len(first):
            span = count + width - 1
            cuts = np.r_[0, span.cumsum()[:-1]]
            at = np.arange(span.sum()) + np.repeat(first - cuts, span)
            twice = np.add.reduceat(hashes[at] == np.repeat(least[first], span), cuts, dtype=np.int64) > 1
            content = any_span_hashes(piece, first, first + count + min_bytes - 1)
            out.append((first + base, count, least[first], content, twice))
    none = np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*out))) if out else (none, none, none.view(np.uint64), none.view(np.uint64), none > 0)


def repeated_windows(data, offsets, min_bytes=MIN_BYTES):
    """Whether the window that starts at each byte lies inside its text and has an equal at another place."""
    step, n = min_bytes // SYMBOLS, len(data)
    repeated = np.zeros(n, bool)
    if n < min_bytes:
        return repeated
    symbols = window_hashes(data, step)
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n)
    places = np.flatnonzero(room >= step)
    number = np.full(n + 1, -1)
    number[places] = np.arange(len(places))
    after = np.where(room[places] >= 2 * step, number[np.minimum(places + step, n)], -1)

    # Suffix order by three symbols at a time; an end comes before everything else.
    _, rank = np.unique(symbols[places], return_inverse=True)
    m, next_ = len(places), after
    for _ in range(2):
        second = np.where(next_ >= 0, rank[next_] + 1, 0)
        twice = np.where(next_ >= 0, next_[next_], -1)
        third = np.where(twice >= 0, rank[twice] + 1, 0)
        order, rank = _ranked((rank + 1, second, third), m + 2)
        next_ = np.where(twice >= 0, next_[twice], -1)

    # The transform: the place of each suffix's one-symbol extension to the front.
    position = np.empty(m, np.int64)
    position[order] = np.arange(m)
    follows = np.where(after[order] >= 0, position[after[order]], -1)
    first = symbols[places[order]]
    border = np.r_[True, first[1:] != first[:-1]]
    waiting = np.flatnonzero(~border)
    a, b = follows[waiting - 1], follows[waiting]
    ends = (a < 0) | (b < 0)
    low, high = np.minimum(a, b), np.maximum(a, b)
    for length in range(1, SYMBOLS):
        borders = border.cumsum()
        parted = ends | (borders[high] > borders[low])
        border[waiting[parted]] = True
        waiting, low, high, ends = (x[~parted] for x in (waiting, low, high, ends))
    repeated[places[order[waiting]]] = True
    repeated[places[order[waiting - 1]]] = True
    return repeated


def _ranked(parts, size):
    """(order, dense ranks) by three numbers below ``size``."""
    if size < 1 << 21:
        keys = (parts[0].astype(np.uint64) << _U(42)) | (parts[1].astype(np.uint64) << _U(21)) | parts[2].astype(np.uint64)
        order = np.argsort(keys)
        new = keys[order][1:] != keys[order][:-1]
    else:
        order = np.lexsort(parts[::-1])
        new = np.logical_or.reduce([p[order][1:] != p[order][:-1] for p in parts])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.r_[0, new.cumsum()]
    return order, rank


def _filed(min_bytes, key_bytes):
    def run(batches):
        for batch, data, offsets in text_slices(batches):
            first, count, key, content, twice = stretches(data, offsets, min_bytes, key_bytes)
            text = np.searchsorted(offsets, first, "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(text)),
                    "first": pa.array(first - offsets[text], pa.int32()),
                    "windows": pa.array(count, pa.int32()),
                    "key": pa.array(key.view(np.int64)),
                    "content": pa.array(content.view(np.int64)),
                    "twice": pa.array(twice),
                }
            )

    return run


def _runs(flags):
    """(start, end) of each run of true values."""
    edge = np.diff(np.r_[False, flags, False].astype(np.int8))
    return np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)


def _repeats(min_bytes):
    def run(table: pa.Table) -> pa.Table:
        # Stretches under one key stay together; some keys at a time keep the arrays small.
        table = table.take(pa.array(np.repeat(np.arange(len(table)), table["copies"].to_numpy()))).sort_by("key").combine_chunks()
        key = table["key"].to_numpy()
        data, offsets = text_buffer(table["stretch"].cast(pa.large_binary()).cast(pa.large_string(), safe=False))
        opens = np.r_[np.flatnonzero(np.r_[True, key[1:] != key[:-1]]), len(key)]
        rows, begins, ends, i = [], [], [], 0
        while i < len(opens) - 1:
            j = max(i + 1, int(np.searchsorted(offsets[opens], offsets[opens[i]] + BLOCK, "right")) - 1)
            own = offsets[opens[i] : opens[j] + 1]
            start, end = _runs(repeated_windows(data[own[0] : own[-1]], own - own[0], min_bytes))
            row = np.searchsorted(own - own[0], start, "right") - 1
            rows.append(opens[i] + row)
            begins.append(start - (own[row] - own[0]))
            ends.append(begins[-1] + end - start + min_bytes - 1)
            i = j
        found = table.select(["key", "windows", "content"]).take(pa.array(np.concatenate(rows)))
        found = found.append_column("begin", pa.array(np.concatenate(begins), pa.int32())).append_column("end", pa.array(np.concatenate(ends), pa.int32()))
        return found.group_by(found.column_names).aggregate([])

    return run


def _windows(min_bytes):
    """Every window of a stretch with the hash of its bytes."""

    def run(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                some = batch.slice(i, 1024)
                data, offsets = text_buffer(some.column("stretch").cast(pa.large_binary()).cast(pa.large_string(), safe=False))
                count = np.diff(offsets) - min_bytes + 1
                row = np.repeat(np.arange(len(count)), count)
                place = np.arange(len(row)) - np.repeat(count.cumsum() - count, count)
                start = offsets[row] + place
                hashes = any_span_hashes(data, start, start + min_bytes).view(np.int64)
                columns = {c: some.column(c).take(pa.array(row)) for c in ("key", "windows", "content", "copies")}
                yield pa.record_batch(columns | {"place": pa.array(place, pa.int32()), "window": pa.array(hashes)})

    return run


def _crowded(stretches_: DataFrame, min_bytes: int) -> DataFrame:
    """Repeated ranges of stretches whose keys hold too much text for one task.

    Their windows are dealt over all tasks by what they hold, and runs of repeated ones are joined up.
    """
    schema = "key long, windows int, content long, copies long, place int, window long"
    each = stored(stretches_.mapInArrow(_windows(min_bytes), schema))
    often = each.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    same = ["key", "windows", "content"]
    run = F.col("place") - F.row_number().over(Window.partitionBy(*same).orderBy("place"))
    runs = each.join(often, "window").withColumn("run", run).groupBy(*same, "run")
    return runs.agg(F.min("place").alias("begin"), (F.max("place") + min_bytes).cast("int").alias("end")).drop("run")


def _cut(batches):
    """Texts without their repeated ranges, and these as disjoint spans."""
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        kept, spans = [], []
        for ranges, a, b in zip(batch.column("ranges").to_pylist(), offsets, offsets[1:]):
            gone = np.zeros(b - a + 1, np.int64)
            for r in ranges or ():
                gone[r["begin"]] += 1
                gone[r["end"]] -= 1
            gone = gone.cumsum()[:-1] > 0
            kept.append(data[a:b][~gone].tobytes() if ranges else data[a:b].tobytes())
            spans.append([{"begin": s, "end": e} for s, e in zip(*(x.tolist() for x in _runs(gone)))])
        span = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "kept": pa.array(kept, pa.binary()), "removed": pa.array(spans, pa.list_(span))})


def repeated_ranges(texts: DataFrame, min_bytes: int = MIN_BYTES, key_bytes: int = KEY_BYTES) -> DataFrame:
    """(doc_id, begin, end) of byte ranges covered by repeated strings; ranges may overlap."""
    whole = stored(texts.select("doc_id", F.octet_length("text").alias("end"), F.sha2("text", 256).alias("digest")))
    # A text that has an equal goes as a whole; the first of the equals stands for them where others are compared.
    equal = whole.where(F.col("end") >= min_bytes).groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    equals = stored(whole.join(equal, "digest").select("doc_id", "first_id", "end"))

    filed = stored(texts.mapInArrow(_filed(min_bytes, key_bytes), "doc_id long, first int, windows int, key long, content long, twice boolean"))
    filed = filed.join(equals.where("doc_id <> first_id"), "doc_id", "left_anti")
    often = filed.groupBy("key").agg(F.count("*").alias("n"), F.max("twice").alias("twice")).where("n > 1 OR twice").select("key")
    members = stored(filed.drop("twice").join(often, "key"))
    same = ["key", "windows", "content"]
    heads = members.groupBy(*same).agg(F.min(F.struct("doc_id", "first")).alias("head"), F.least(F.count("*"), F.lit(2)).alias("copies"))
    heads = stored(heads.select(*same, "copies", "head.*"))

    by_key = heads.groupBy("key").agg(F.sum(F.col("copies") * (F.col("windows") + (min_bytes - 1))).alias("bytes"))
    by_key = stored(by_key.withColumn("crowded", F.col("bytes") > CALL_BYTES))
    size = by_key.where("NOT crowded").agg(F.sum("bytes").alias("bytes")).first()["bytes"] or 0
    call = F.pmod(F.xxhash64("key"), F.lit(int(size // CALL_BYTES) + 1)).alias("call")
    stretch = F.substring(F.encode("text", "UTF-8"), F.col("first") + 1, F.col("windows") + F.lit(min_bytes - 1))
    # The stretches grow with the documents, so they are never broadcast.
    def dealt(some):
        return texts.join(some.hint("merge"), "doc_id").select(*same, "copies", stretch.alias("stretch"), call)

    crowded = by_key.where("crowded").select("key")
    few = dealt(heads.join(crowded, "key", "left_anti"))
    found = stored(few.groupBy("call").applyInArrow(_repeats(min_bytes), "key long, windows int, content long, begin int, end int"))
    if not crowded.isEmpty():
        found = found.union(stored(_crowded(dealt(heads.join(crowded, "key")).drop("call"), min_bytes)))
    ranges = members.join(found, same).select("doc_id", (F.col("first") + F.col("begin")).alias("begin"), (F.col("first") + F.col("end")).alias("end"))
    return ranges.union(equals.select("doc_id", F.lit(0), "end"))


def without_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES, key_bytes: int = KEY_BYTES) -> DataFrame:
    """(doc_id, kept, removed) for every document: the bytes that remain and the spans that go.

    Removes each byte covered by a string of ``min_bytes`` bytes (a multiple of 8) that
    also starts anywhere else, in the same document or another.  Strings are
    judged on the texts as given and never run across two documents, and all copies go.
    ``kept`` is binary, since a cut can fall inside a character.
    A NULL text counts as empty.
    """
    if min_bytes % SYMBOLS or key_bytes > min_bytes:
        raise ValueError(f"min_bytes must be a multiple of {SYMBOLS} and at least key_bytes")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = repeated_ranges(texts, min_bytes, key_bytes).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
    joined = texts.join(ranges.hint("merge"), "doc_id", "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(_cut, "doc_id long, kept binary, removed array<struct<begin:int,end:int>>")


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeats in the whole ``documents`` table, by document."""
    cut = without_repeated_bytes(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
