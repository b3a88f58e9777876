"""Collocations: phrases whose words occur together far more than apart.

Counting every phrase of a corpus exactly would shuffle several times its
text.  Instead a first pass counts hashed phrases in Misra-Gries summaries,
one for each part of the hash space.  A summary holds more counters than its
part has occurrences divided by the least frequency, so no frequent phrase can
fall out.  The few hashes that survive become a bitmap of bounded size, and a
second pass counts the phrases it lets through as whole texts.
"""

from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.llm.textbytes import mix, powers, span_hashes, text_slices, words
from ledgerhouse.sources.scratch import stored
from ledgerhouse.sources.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
TOP = 2000
#: A phrase gives way to a longer one that has this share of its occurrences.
COVERED_PERCENT = 80
#: Text whose phrases are added up before they leave a task, and text whose phrases one summary counts at most.
TASK_BLOCK = 6 << 20
PART_TEXT = 1 << 30
#: Bits of the survivors' bitmap: wanted for each survivor, and at most.
BITS_EACH, MOST_BITS = 32, 1 << 29

_U = np.uint64
_WORD = np.ones(256, bool)
_WORD[[0x20, 0x09, *range(0x0A, 0x0E), *b".,;:!?"]] = False
_BREAK = np.zeros(256, bool)
_BREAK[[*range(0x0A, 0x0E), *b".,;:!?"]] = True


# ---------------------------------------------------------------- phrases inside tasks


def phrases(data, offsets, langs, longest=LONGEST):
    """(lower-cased bytes, word starts, word ends, words before each text, hashes).

    ``hashes[k]`` are those of the phrases of k+1 words at each word, and ``sound[k]`` whether there is one:
    phrases stay inside a text and between punctuation marks.
    """
    lower, starts, ends, first = words(data, offsets, _WORD)
    breaks = np.cumsum(_BREAK[data], dtype=np.int32)[starts]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    piece = breaks + text  # grows with every mark and every text
    up, _ = powers(longest)
    own, salt = span_hashes(lower, starts, ends), langs[text]
    total, hashes, sound = np.zeros(len(own), _U), [], []
    for k in range(longest):
        n = max(len(own) - k, 0)
        total = total[:n] + own[k:] * up[k]
        hashes.append(mix(total + salt[:n] + _U(k + 1)))
        sound.append(piece[k:] == piece[:n])
    return lower, starts, ends, first, hashes, sound


def _lang_hashes(column):
    """A hash for each row's language."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    kinds = column.dictionary_encode()
    names = [b"_" + n.encode() for n in kinds.dictionary.to_pylist()]
    sizes = np.array([len(n) for n in names], np.int64)
    ends = sizes.cumsum()
    hashed = span_hashes(np.frombuffer(b"".join(names), np.uint8), ends - sizes, ends)
    return hashed[kinds.indices.to_numpy(zero_copy_only=False)]


def part_of(hashes, parts):
    """The part of the hash space that each hash falls in; the low 32 bits tell the hashes of a part apart."""
    return ((hashes >> _U(32)) * _U(parts)) >> _U(32)


def _counted(parts, longest):
    """Rows (part, seq, mass, keys, counts) of one task: phrase hashes with their frequencies, by part.

    The masses come first in a part's order, so that its summary can be sized before it is filled.
    """

    def packed(hashes):
        hashes = np.sort(np.concatenate(hashes))
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        counts = np.diff(np.r_[first, len(hashes)])
        hashes = hashes[first]
        part = part_of(hashes, parts).astype(np.int64)
        cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
        own = part[cuts[:-1]]
        mass = np.add.reduceat(counts, cuts[:-1])
        # Counts of 255 or more are rare and stand as repeated keys.
        again = (counts - 1) // 255
        keys = [np.repeat(hashes[a:b], again[a:b] + 1).astype(np.uint32) for a, b in zip(cuts[:-1], cuts[1:])]
        small = [_bytes_of(counts[a:b], again[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        n = len(own)
        return pa.record_batch(
            {
                "part": pa.array(np.r_[own, own], pa.int32()),
                "seq": pa.array([0] * n + [1] * n, pa.int32()),
                "mass": pa.array(np.r_[mass, np.zeros(n, np.int64)], pa.int64()),
                "keys": pa.array([None] * n + [k.tobytes() for k in keys], pa.binary()),
                "counts": pa.array([None] * n + [c.tobytes() for c in small], pa.binary()),
            }
        )

    def run(batches):
        held, size = [], 0
        for batch, data, offsets in text_slices(batches):
            *_, hashes, sound = phrases(data, offsets, _lang_hashes(batch.column("lang")), longest)
            held += [h[s] for h, s in zip(hashes, sound)]
            size += len(data)
            if size >= TASK_BLOCK:
                if any(map(len, held)):
                    yield packed(held)
                held, size = [], 0
        if any(map(len, held)):
            yield packed(held)

    return run


def _bytes_of(counts, again):
    """Counts as bytes; one above 255 as several that add up to it."""
    out = np.full(len(counts) + again.sum(), 255, np.uint8)
    out[np.cumsum(again + 1) - 1] = counts - 255 * again
    return out


# ---------------------------------------------------------------- summaries


class Summary:
    """Misra-Gries counters: ``lost`` is the most by which any key's count is too small."""

    def __init__(self, capacity):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def add(self, keys, counts):
        """Merge counters of any other summary or count."""
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else []
        self.keys, self.counts = keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts
        if len(self.keys) > self.capacity:
            cut = len(self.keys) - self.capacity - 1
            least = np.partition(self.counts, cut)[cut]
            self.lost += int(least)
            left = self.counts > least
            self.keys, self.counts = self.keys[left], self.counts[left] - least

    def frequent(self, least):
        """Keys that may have occurred ``least`` times, among them all that have."""
        return self.keys[self.counts + self.lost >= least]


def _summarised(least):
    """The survivors of each part, from rows sorted by part with the masses first."""

    def merge(summary, held):
        keys, counts = (np.concatenate([np.frombuffer(x, kind) for x in some]) for some, kind in zip(zip(*held), (np.uint32, np.uint8)))
        summary.add(keys, counts.astype(np.int64))

    def survivors_of(rows):
        summary, mass, held, size = None, 0, [], 0
        for row in rows:
            if not row["seq"]:
                mass += row["mass"]
                continue
            # Each loss of one takes more than mass / least occurrences away, so fewer than ``least`` are ever lost.
            summary = summary or Summary(mass // least + 1)
            held.append((row["keys"], row["counts"]))
            size += len(row["counts"])
            if size > max(summary.capacity, 1 << 20):
                merge(summary, held)
                held, size = [], 0
        if held:
            merge(summary, held)
        return summary.frequent(least)

    def run(batches):
        rows = (row for batch in batches for i in range(0, batch.num_rows, 64) for row in batch.slice(i, 64).to_pylist())
        for part, own in groupby(rows, key=lambda row: row["part"]):
            keys = survivors_of(own)
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "n": pa.array([len(keys)], pa.int64()), "keys": pa.array([keys.tobytes()], pa.binary())})

    return run


def _bitmaps(parts, bits):
    """Each part's stretch of the bitmap that lets survivors through."""

    def run(batches):
        for batch in batches:
            maps = []
            for keys in batch.column("keys").to_pylist():
                bit = np.zeros(bits, bool)
                bit[places(np.frombuffer(keys, np.uint32), bits)] = True
                maps.append(np.packbits(bit, bitorder="little").tobytes())
            yield pa.record_batch({"part": batch.column("part"), "map": pa.array(maps, pa.binary())})

    return run


def places(keys, bits):
    """A bit for each key of a part; ``bits`` is a power of two."""
    return (mix(keys.astype(_U)) & _U(bits - 1)).astype(np.int64)


def survivors(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, part_text: int = PART_TEXT):
    """(parts, bits a part, bitmap) that lets through every phrase that occurs ``least`` times in its language.

    The bitmap takes 64 MB at most.  With more survivors than it can tell apart it lets more
    phrases through, which the exact count then drops.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // part_text + 1)
    counted = docs.mapInArrow(_counted(parts, longest), "part int, seq int, mass long, keys binary, counts binary")
    dealt = counted.repartition(parts, "part").sortWithinPartitions("part", "seq")
    left = stored(dealt.mapInArrow(_summarised(least), "part int, n long, keys binary"))
    number = left.agg(F.sum("n")).first()[0] or 0
    bits = 8
    while bits * parts < min(number * BITS_EACH, MOST_BITS // 2):
        bits *= 2
    bitmap = np.zeros((parts, bits // 8), np.uint8)
    for row in left.where("n > 0").mapInArrow(_bitmaps(parts, bits), "part int, map binary").collect():
        bitmap[row["part"]] = np.frombuffer(row["map"], np.uint8)
    return parts, bits, bitmap.ravel()


# ---------------------------------------------------------------- exact counts


def _let_through(shared, longest):
    """(lang, words, phrase, n) of phrases that the bitmap holds, and each language's words under the phrase NULL."""

    def run(batches):
        parts, bits, bitmap = shared.value
        for batch, data, offsets in text_slices(batches, limit=TASK_BLOCK // 2):
            lang = batch.column("lang")
            lower, starts, ends, first, hashes, sound = phrases(data, offsets, _lang_hashes(lang), longest)
            text, whole = np.repeat(np.arange(len(offsets) - 1), np.diff(first)), lower.tobytes()
            at, size, count, names = [], [], [], []
            for k in range(longest):
                here = np.flatnonzero(sound[k])
                own = hashes[k][here]
                bit = part_of(own, parts).astype(np.int64) * bits + places(own.astype(np.uint32), bits)
                here = here[(bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1]
                _, one, times = np.unique(hashes[k][here], return_index=True, return_counts=True)
                one = here[one]
                at.append(text[one])
                size.append(np.full(len(one), k + 1))
                count.append(times)
                for a, b in zip(starts[one].tolist(), ends[one + k].tolist()):
                    names.append(whole[a:b])
            names = pa.array(names, pa.binary()).cast(pa.string())
            # Words may stand apart by several spaces or tabs.
            names = pc.replace_substring_regex(names, "[ \t]+", " ")
            yield pa.record_batch(
                {
                    "lang": lang.take(pa.array(np.concatenate(at))),
                    "words": pa.array(np.concatenate(size), pa.int32()),
                    "phrase": names,
                    "n": pa.array(np.concatenate(count), pa.int64()),
                }
            )
            yield pa.record_batch(
                {
                    "lang": lang,
                    "words": pa.array(np.zeros(len(lang)), pa.int32()),
                    "phrase": pa.nulls(len(lang), pa.string()),
                    "n": pa.array(np.diff(first), pa.int64()),
                }
            )

    return run


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """(lang, words, phrase, n): exact counts of phrases that occur ``least`` times, and of all words with ``words`` 0."""
    shared = docs.sparkSession.sparkContext.broadcast(survivors(docs, least, longest))
    found = docs.mapInArrow(_let_through(shared, longest), "lang string, words int, phrase string, n long")
    return found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def _wide(c) -> Column:
    return F.col(c).cast("decimal(38,0)")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, longest: int = LONGEST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    Phrases are 2 to ``longest`` neighbouring words between punctuation marks, with A-Z lower-cased, that occur
    ``least`` times or more (``a``).  ``score`` is two million times a / (l + r), rounded down, where l and r count the
    two parts of the phrase, cut where that is lowest; ``n`` counts the language's words.  A phrase gives
    way to any longer frequent one that holds 80% of its occurrences.  Equal scores are ranked by ``a``, then by phrase.

    Needs a ``text`` and a ``lang``; other columns are ignored.  A NULL text is empty, a NULL lang is 'und'.
    Repeated rows count each time.  Phrases are told apart inside a task by hashes of 64 bits and after that as texts.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = stored(frequent_phrases(texts, least, longest))
    known, sizes = counts.where("words > 0"), counts.where("words = 0").select("lang", F.col("n").alias("all_words"))
    long = known.where("words > 1").withColumn("word", F.split("phrase", " "))

    # A longer phrase has no more occurrences than the one in between, so one word more is enough to look at.
    joined = lambda start, size: F.array_join(F.slice("word", start, size), " ")
    inner = F.explode(F.array(joined(F.lit(1), F.col("words") - 1), joined(F.lit(2), F.col("words") - 1)))
    longer = long.where("words > 2").select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = long.join(longer, ["lang", "phrase"], "left")
    own = own.where(F.col("longer").isNull() | (100 * _wide("longer") < COVERED_PERCENT * _wide("n")))

    cuts = own.select("lang", "phrase", F.col("n").alias("a"), "words", "word", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    part = lambda name, n: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    scored = scored.withColumn("score", F.expr("(2000000 * CAST(a AS DECIMAL(30,0))) DIV (CAST(l AS DECIMAL(30,0)) + r)"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2,000 collocations of every language of the whole ``documents`` table."""
    return collocations(read_table(spark, data_dir, "documents", ["text", "lang"]))
