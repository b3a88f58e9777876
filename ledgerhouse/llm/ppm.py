"""Language-model scores by prediction by partial matching (PPM).

A trie of byte contexts, up to five bytes deep, is counted over all training
documents.  A byte is predicted from its longest known context; where it is
new there, an escape leads to the next shorter context, in which the bytes just
ruled out no longer take part (symbol exclusion).  A document's score is the
sum over its bytes and a final end mark.

The trie shared with every task leaves out contexts rarer than one in 2^20 bytes, so
it has at most 2^20 contexts per depth, however large the corpus.  Bytes after rarer
contexts are scored from the table of all counts, dealt out by the shortest
context that the shared trie lacks: all that extends it is itself rare, so a task
sees it whole.  For comparison each document also gets its score under a
smoothed word-frequency model.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.textbytes import mix, span_hashes, text_slices, words
from ledgerhouse.sources.scratch import stored
from ledgerhouse.sources.tables import read_table

DEPTH = 5
#: Shares of all training bytes and words that a context and a word need to be in the shared model.
CONTEXT_SHARE = 2.0**-20
WORD_SHARE = 2.0**-22
#: Byte strings with rare contexts that one task call takes.
ROWS_PER_CALL = 1 << 18

_U = np.uint64
#: Bytes that UTF-8 never uses mark where a text starts and ends.
_START, _END = 0xFE, 0xFF
_SYMBOLS = 255
_END_WORD = np.int64(-1)


def grams(data, offsets, depth=DEPTH):
    """(each byte and end mark with the ``depth`` bytes before it, grams before each text); the latest byte is lowest."""
    n = np.diff(offsets)
    first = offsets[:-1] + np.arange(len(n)) * (depth + 1) + depth
    text = np.full(len(data) + len(n) * (depth + 1) + depth, _START, np.uint8)
    text[np.arange(len(data)) + np.repeat(first - offsets[:-1], n)] = data
    text[first + n] = _END
    out = np.zeros(len(text) - depth, np.uint64)
    for k in range(depth + 1):
        out |= text[depth - k : len(text) - k].astype(np.uint64) << _U(8 * k)
    inside = np.ones(len(out), bool)
    inside[((first + n + 1)[:, None] + np.arange(depth) - depth).ravel().clip(max=len(out) - 1)] = False
    if len(n):
        inside[first[-1] + n[-1] - depth] = True
    before = np.r_[0, (n + 1).cumsum()]
    return out[inside], before


def counted(parts):
    """Distinct keys and their total counts."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[cuts], np.add.reduceat(counts, cuts) if len(cuts) else counts


def _distinct(keys):
    keys = np.sort(keys)
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[cuts], np.diff(np.r_[cuts, len(keys)])


def _gathered(depth, held=1 << 21):
    """Counts of words and byte strings, added up over as many texts as memory allows."""

    def rows(kind, parts):
        keys, counts = counted(parts)
        for i in range(0, len(keys), 1 << 16):
            some = keys[i : i + (1 << 16)].view(np.int64)
            yield pa.record_batch({"word": pa.array(np.full(len(some), kind)), "key": pa.array(some), "n": pa.array(counts[i : i + (1 << 16)])})

    def run(batches):
        parts = {True: [], False: []}
        for _, data, offsets in text_slices(batches):
            lower, starts, ends, _ = words(data, offsets)
            end_words = (np.array([_END_WORD]).view(np.uint64), np.array([len(offsets) - 1]))
            parts[True] += [_distinct(span_hashes(lower, starts, ends)), end_words]
            parts[False].append(_distinct(grams(lower, offsets, depth)[0]))
            for kind, some in parts.items():
                if sum(len(k) for k, _ in some) > held:
                    parts[kind] = [counted(some)]
                    if len(parts[kind][0][0]) > held // 2:
                        yield from rows(kind, parts[kind])
                        parts[kind] = []
        for kind, some in parts.items():
            if some:
                yield from rows(kind, some)

    return run


class Trie:
    """Contexts by depth, with counts ready for escapes and exclusion."""

    def __init__(self, pairs, depth=DEPTH, base=None):
        """``pairs``: for each depth from 0, (context bytes followed by a byte, count); ``base``: a trie of other contexts to add."""
        self.depth, self.base, self.pairs, self.contexts = depth, base, [], []
        for k, (keys, counts) in enumerate(pairs):
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order].astype(np.float64)
            contexts, first = np.unique(keys >> _U(8), return_index=True)
            add = lambda x: np.add.reduceat(x, first) if len(first) else np.zeros(0)
            # What the bytes seen here count one level up: they are excluded there after an escape.
            above = self._count(k - 1, keys & _U((1 << 8 * k) - 1)) if k else np.zeros(len(keys))
            self.pairs.append((keys, counts))
            self.contexts.append((contexts, add(counts), add(np.ones(len(keys))), add(above)))

    @staticmethod
    def _find(sorted_, keys):
        if not len(sorted_):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(sorted_, keys), len(sorted_) - 1)
        return at, sorted_[at] == keys

    def _count(self, k, keys):
        at, known = self._find(self.pairs[k][0], keys)
        own = np.where(known, self.pairs[k][1][at], 0) if known.any() else np.zeros(len(keys))
        return own + self.base._count(k, keys) if self.base else own

    def _context(self, k, keys):
        """(known, total, kinds, above) of contexts; sums are 0 where unknown."""
        at, known = self._find(self.contexts[k][0], keys)
        own = [known, *(np.where(known, x[at], 0) if known.any() else np.zeros(len(keys)) for x in self.contexts[k][1:])]
        return [a + b for a, b in zip(own, self.base._context(k, keys))] if self.base else own

    def lacks(self, k, keys):
        """Whether the ``k`` bytes before the lowest byte of each gram are a context missing here."""
        return ~self._find(self.contexts[k][0], keys >> _U(8) & _U((1 << 8 * k) - 1))[1]

    def log10(self, keys):
        """log10 probability of the lowest byte of each gram after the others."""
        out, todo = np.zeros(len(keys)), np.arange(len(keys))
        gone_n, gone_kinds = np.zeros(len(keys)), np.zeros(len(keys))
        for k in range(self.depth, -1, -1):
            pair = keys[todo] & _U((1 << 8 * (k + 1)) - 1)
            known, total, kinds, above = self._context(k, pair >> _U(8))
            if not known.any():
                continue
            count = self._count(k, pair)
            n, d = total - gone_n, kinds - gone_kinds
            seen, new = known & (count > 0), known & (count == 0)
            # Half a count of every byte seen goes to the escape.
            out[todo[seen]] += np.log10((count[seen] - 0.5) / n[seen])
            escapes = new & (d > 0)
            out[todo[escapes]] += np.log10(0.5 * d[escapes] / n[escapes])
            gone_n, gone_kinds = np.where(new, above, gone_n)[~seen], np.where(new, kinds, gone_kinds)[~seen]
            todo = todo[~seen]
        out[todo] -= np.log10(_SYMBOLS - gone_kinds)
        return out


class Memory:
    """Scores of grams met before, in a table of fixed size; NaN if the trie lacks the longest context."""

    def __init__(self, trie, size=1 << 20):
        self.trie, self.keys, self.scores = trie, np.zeros(size, np.uint64), np.zeros(size)

    def log10(self, keys):
        slots = (mix(keys) & _U(len(self.keys) - 1)).astype(np.int64)
        scores = self.scores[slots]
        new = np.flatnonzero(self.keys[slots] != keys)
        if len(new):
            some, at = np.unique(keys[new], return_inverse=True)
            scores[new] = np.where(self.trie.lacks(self.trie.depth, some), np.nan, self.trie.log10(some))[at]
            # Of several grams for one slot the last stays, with its own score.
            self.keys[slots[new]], self.scores[slots[new]] = keys[new], scores[new]
        return scores


_latest = []


def _memory(trie):
    """The process's memory for ``trie``, which gets faster with every task."""
    if not _latest or _latest[0].trie is not trie:
        _latest[:] = [Memory(trie)]
    return _latest[0]


class Model:
    """A trie and the frequent words: sorted hashes with their counts; ``n`` words in all, ``kinds`` distinct."""

    def __init__(self, trie, word_keys, word_counts, n, kinds):
        order = np.argsort(word_keys)
        self.trie, self.word_keys, self.n, self.kinds = trie, word_keys[order], n, kinds
        self.word_counts = word_counts[order]


def trained(docs: DataFrame, depth: int = DEPTH, context_share: float = CONTEXT_SHARE, word_share: float = WORD_SHARE):
    """(model, table of all word counts, table of all byte string counts) from every document given."""
    counts = stored(
        docs.select("text").mapInArrow(_gathered(depth), "word boolean, key long, n long").groupBy("word", "key").agg(F.sum("n").alias("n"))
    )
    totals = {r.word: (r.kinds, r.n) for r in counts.groupBy("word").agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).collect()}
    kinds, n = totals.get(True, (0, 0))
    level = F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level")
    cut = F.expr("key & (CASE WHEN level = 7 THEN -1 ELSE shiftleft(1L, 8 * (level + 1)) - 1 END)").alias("pair")
    pairs = stored(counts.where("NOT word").select("key", "n", level).groupBy("level", cut).agg(F.sum("n").alias("n")))
    context = F.shiftrightunsigned("pair", 8).alias("context")
    common = pairs.groupBy("level", context).agg(F.sum("n").alias("all")).where(F.col("all") >= totals.get(False, (0, 0))[1] * context_share)
    rows = pairs.select("level", "pair", "n", context).join(common, ["level", "context"]).select("level", "pair", "n").toArrow()
    level, pair, count = (rows[c].to_numpy() for c in ("level", "pair", "n"))
    trie = Trie([(pair[level == k].view(np.uint64), count[level == k]) for k in range(depth + 1)], depth)

    word_counts = counts.where("word").select("key", "n")
    frequent = word_counts.where(F.col("n") >= n * word_share).toArrow()
    return Model(trie, frequent["key"].to_numpy(), frequent["n"].to_numpy(), n, kinds), word_counts, counts.where("NOT word").select("key", "n")


def _scored(shared):
    def run(batches):
        model = shared.value
        memory, size = _memory(model.trie), model.n + 0.5 * (model.kinds + 1)
        for batch, data, offsets in text_slices(batches):
            lower, starts, ends, first = words(data, offsets)
            keys, before = grams(lower, offsets, model.trie.depth)
            # The end of a text is a word of its own.
            hashed = np.insert(span_hashes(lower, starts, ends).view(np.int64), first[1:], _END_WORD)
            first = first + np.arange(len(first))
            at, known = Trie._find(model.word_keys, hashed)
            base = np.where(known, np.log10((model.word_counts[at] if len(model.word_counts) else 0) + 0.5) - np.log10(size), 0.0)
            rare = np.flatnonzero(~known)
            scores = memory.log10(keys)
            deep = np.flatnonzero(np.isnan(scores))
            scores[deep] = 0
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": pa.array(np.diff(first)),
                    "n_known": pa.array(np.add.reduceat(known, first[:-1], dtype=np.int64)),
                    "base_score": pa.array(np.add.reduceat(base, first[:-1])),
                    "score": pa.array(np.add.reduceat(scores, before[:-1])),
                    "rare": pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first), pa.int32()), pa.array(hashed[rare])),
                    "deep": pa.ListArray.from_arrays(pa.array(np.searchsorted(deep, before), pa.int32()), pa.array(keys[deep].view(np.int64))),
                }
            )

    return run


def _routed(shared):
    """Grams whose longest context the shared trie lacks, with a hash of the shortest that it lacks."""

    def run(batches):
        trie = shared.value.trie
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            rare = np.flatnonzero(trie.lacks(trie.depth, keys))
            keys, todo, route = keys[rare], np.arange(len(rare)), np.zeros(len(rare), np.uint64)
            for k in range(trie.depth + 1):
                new = trie.lacks(k, keys[todo])
                route[todo[new]] = mix((keys[todo[new]] >> _U(8) & _U((1 << 8 * k) - 1)) + (_U(k) << _U(56)))
                todo = todo[~new]
            yield pa.record_batch({"route": pa.array(route.view(np.int64)), "key": pa.array(keys.view(np.int64)), "n": batch.column("n").take(pa.array(rare))})

    return run


def _looked_up(shared):
    """Scores of the grams with count 0 under the shared trie and the contexts that the other rows add."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        trie, keys, n = shared.value.trie, frame["key"].to_numpy().view(np.uint64), frame["n"].to_numpy()
        pairs, learned = [], n > 0
        for k in range(trie.depth + 1):
            pair, count = counted([(keys[learned] & _U((1 << 8 * (k + 1)) - 1), n[learned])])
            new = trie.lacks(k, pair)
            pairs.append((pair[new], count[new]))
        asked = keys[~learned]
        return pd.DataFrame({"key": asked.view(np.int64), "deep_score": Trie(pairs, trie.depth, trie).log10(asked)})

    return run


def deep_scores(grams: DataFrame, byte_counts: DataFrame, shared) -> DataFrame:
    """(key, deep_score) of each distinct gram whose longest context the shared trie lacks."""
    asked = grams.select("key").distinct().withColumn("n", F.lit(0).cast("long"))
    routed = stored(asked.union(byte_counts).mapInArrow(_routed(shared), "route long, key long, n long"))
    call = F.pmod("route", F.lit(routed.count() // ROWS_PER_CALL + 1)).alias("call")
    return routed.groupBy(call).applyInPandas(_looked_up(shared), "key long, deep_score double")


def scored(docs: DataFrame, model: Model, word_counts: DataFrame, byte_counts: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every document.

    Scores are log10 probabilities of the whole text with A-Z lower-cased: ``score`` under the trie, ``base_score``
    under smoothed word frequencies.  ``n_known`` counts words that training
    has seen.  The end of a text counts as one word; a NULL text is an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>, deep array<long>"
    first = stored(docs.select("doc_id", "text").mapInArrow(_scored(shared), schema))
    # Words outside the shared model are looked up in the table of all counts.
    size = F.lit(float(model.n + 0.5 * (model.kinds + 1)))
    rare = first.select("doc_id", F.explode("rare").alias("key")).join(word_counts, "key", "left")
    rest = rare.groupBy("doc_id").agg(
        F.count("n").alias("more_known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / size)).alias("more_score")
    )
    deep = first.select("doc_id", F.explode("deep").alias("key"))
    below = deep.join(deep_scores(deep, byte_counts, shared), "key").groupBy("doc_id").agg(F.sum("deep_score").alias("deep_score"))
    return first.drop("rare", "deep").join(rest, "doc_id", "left").join(below, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(model.n)).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_score", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("deep_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table, learned from four fifths of it."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    result = scored(docs, *trained(docs.where(~held_out)))
    return result.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
