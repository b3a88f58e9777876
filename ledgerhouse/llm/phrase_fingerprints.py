"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a compressor of the Lempel-Ziv family would: each phrase is the
shortest run of bytes that is not in the text's dictionary yet.  Texts that
would help compress each other share phrases.  The smallest hashes of the
phrase set are its fingerprint, and two fingerprints estimate the share of
phrases that their texts have in common.
"""

import base64
import hashlib
from collections import namedtuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.llm.textbytes import span_hashes, text_slices
from ledgerhouse.sources.scratch import stored
from ledgerhouse.sources.tables import read_table

#: Hashes in a fingerprint, of six bytes each.
MINIMA = 128
#: Text of neighbouring documents that one stretch holds, and stretches at most.
STRETCH_BYTES, MOST_STRETCHES = 4 << 20, 100_000

_U = np.uint64


#: How far a parse has come: the dictionary, where phrases ended, the place in the dictionary, and the bytes read.
Parse = namedtuple("Parse", ["followed", "ends", "node", "size"], defaults=({}, [], 0, 0))


def parsed(data: bytes, before: Parse = Parse()) -> Parse:
    """The parse of ``data``, carried on from that of the text before it."""
    followed, ends, node = before.followed.copy(), before.ends.copy(), before.node
    known, size = followed.get, 256 * len(followed)
    for at, byte in enumerate(data, before.size + 1):
        step = node | byte
        node = known(step, 0)
        if not node:
            size += 256
            followed[step] = size
            ends.append(at)
    return Parse(followed, ends, node, before.size + len(data))


def minima(data: bytes, parse: Parse) -> np.ndarray:
    """The smallest hashes of the phrase set of a parsed text, sorted; a last phrase that is in the dictionary already counts as well."""
    if not data:
        return np.zeros(0, _U)
    ends = np.array(parse.ends + [len(data)] * (parse.node > 0), np.int64)
    hashed = np.sort(span_hashes(np.frombuffer(data, np.uint8), np.r_[0, ends[:-1]], ends) >> _U(16))
    return hashed[np.r_[True, hashed[1:] != hashed[:-1]]][:MINIMA]


def fingerprint(data: bytes) -> np.ndarray:
    """The fingerprint of a text; empty for an empty one."""
    return minima(data, parsed(data))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases among all phrases of two texts, from 0 to 1; exact for short texts."""
    if np.array_equal(a, b):
        return 1.0
    both = np.sort(np.concatenate([a, b]))
    again = np.r_[False, both[1:] == both[:-1]]
    some = np.cumsum(~again) <= MINIMA
    return float((again & some).sum() / (~again & some).sum())


def as_text(minima: np.ndarray) -> str:
    """Eight characters of base64 for each hash."""
    return base64.b64encode(minima.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    """The hashes of a fingerprint's text."""
    raw = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, 6)
    return np.concatenate([np.zeros((len(raw), 2), np.uint8), raw], axis=1).view(">u8").ravel().astype(_U)


def _fingerprints(column):
    def run(batches):
        for batch, data, offsets in text_slices(batches, column):
            whole = data.tobytes()
            found = [as_text(fingerprint(whole[a:b])) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(found, pa.string())})

    return run


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) for every document.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Equal texts have equal fingerprints; that of an
    empty or NULL text is empty.  Compare two with ``likeness(from_text(a), from_text(b))``.
    """
    return docs.select("doc_id", "text").mapInArrow(_fingerprints("text"), "doc_id long, fingerprint string")


# ---------------------------------------------------------------- documents and their neighbours


def stretches(docs: DataFrame, size: int = STRETCH_BYTES) -> list:
    """The largest ids of stretches of neighbouring documents, falling; each holds about ``size`` bytes of text.

    Only ids and lengths are sorted.  What reaches the driver is one id for each stretch.
    """
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    size = max(size, total // MOST_STRETCHES + 1)
    dealt = stored(sized.repartitionByRange(F.desc("doc_id")).withColumn("part", F.spark_partition_id()))
    along = Window.partitionBy("part").orderBy(F.desc("doc_id"))
    numbered = dealt.withColumn("number", F.floor(F.sum("size").over(along) / size))
    starts = numbered.groupBy("part", "number").agg(F.max("doc_id").alias("start"))
    return sorted({r["start"] for r in starts.collect()}, reverse=True)


def _dealt(starts):
    """Rows with the stretch they belong to; the first of a stretch also end the one before, the last of all is followed by the first."""
    falling = -np.array(starts)

    def run(batches):
        for batch in batches:
            ids = -batch.column("doc_id").to_numpy()
            own = np.searchsorted(falling, ids, "right") - 1
            leads = np.flatnonzero(falling[own] == ids)
            rows = pa.array(np.r_[np.arange(len(ids)), leads])
            place = np.r_[own, (own[leads] - 1) % len(falling)]
            follows = np.r_[np.zeros(len(ids), bool), np.ones(len(leads), bool)]
            out = {"stretch": pa.array(place, pa.int32()), "follows": pa.array(follows)}
            yield pa.record_batch(out | {c: batch.column(c).take(rows) for c in ("doc_id", "text")})

    return run


def _compared(batches):
    """Each document with the one after it; rows arrive by stretch, in falling order of ids."""

    def result(rows):
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    before, out = None, []
    for batch in batches:
        for i in range(0, batch.num_rows, 64):
            for row in batch.slice(i, 64).to_pylist():
                text, same = row["text"] or "", before is not None and before["stretch"] == row["stretch"]
                if same and before["follows"]:
                    continue
                # The edited text starts like the text itself, so both parses share that start.
                cut = len(text) // 3
                start, end = text[: len(text) - cut].encode(), text[len(text) - cut :].encode()
                shared = parsed(start)
                own = minima(start + end, parsed(end, shared))
                if same:
                    added = text[: before["cut"]].encode()
                    changed = before["start"] + added
                    new = minima(changed, parsed(added, before["parse"]))
                    near = likeness(before["own"], new), likeness(before["own"], own)
                    out.append((before["doc_id"], before["size"], hashlib.sha256(changed).hexdigest(), as_text(before["own"]), as_text(new), *near))
                before = row | {"cut": cut, "start": start, "parse": shared, "own": own, "size": len(text)}
            if out:
                yield result(out)
                out = []


def compared_with_edits(docs: DataFrame, stretch: int = STRETCH_BYTES) -> DataFrame:
    """Each document's fingerprint beside those of an edited text and of the next document.

    The next document is the one with the next smaller ``doc_id``; the one after the last is the first.  The edited
    text has its last third replaced by the start of the next document.  ``near_edited`` and ``near_next`` are the
    likenesses of the fingerprints.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A NULL text is empty, and rows without an id give no result.
    Rows that share an id follow one another in the order of their texts.  A single document follows itself.
    """
    whole = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    starts = stretches(whole, stretch)
    if not starts:
        return docs.sparkSession.createDataFrame([], schema)
    dealt = whole.mapInArrow(_dealt(starts), "stretch int, follows boolean, doc_id long, text string")
    in_order = dealt.repartition("stretch").sortWithinPartitions("stretch", "follows", F.desc("doc_id"), "text")
    return in_order.mapInArrow(_compared, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table, beside those of edited texts and next documents."""
    return compared_with_edits(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
