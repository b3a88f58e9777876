"""Toxicity scores from a small bidirectional recurrent network.

A word enters as the sum of two learned inputs: a vector for the word itself
and vectors for its character 3- to 5-grams, with marks at both ends.  A gated
recurrent layer reads each window of 32 words in both directions, attention
pools its states, and a logistic unit scores the window.  Windows overlap by
half and cover the whole text; a document scores as its worst window.

The network is trained in numpy on a bounded sample of labelled documents.
Labels hold for documents, not windows, so training alternates between
finding each document's worst window and learning from those.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.textbytes import LETTERS, mix, span_hashes, text_buffer, text_slices, words
from ledgerhouse.sources.tables import read_table

WINDOW = 32
STRIDE = 16
#: Labelled documents to learn from, at most, and the longest text among them in bytes.
TOXIC_SAMPLE = 1000
CLEAN_SAMPLE = 2000
SAMPLE_BYTES = 20_000

_U = np.uint64
_ROWS = 1 << 16
_DIM = 8
_HIDDEN = 8
_GRAM_BYTES = mix(np.arange(1, 258, dtype=np.uint64))


def word_features(data, starts, ends, hashes):
    """(word row, n-gram rows by position, first position of each word) of words with the given hashes."""
    sizes = ends - starts + 2
    first = np.r_[0, sizes.cumsum()[:-1]]
    word = np.repeat(np.arange(len(starts)), sizes)
    place = np.arange(len(word)) - first[word]
    inner = (place > 0) & (place < sizes[word] - 1)
    letters = np.full(len(word) + 4, 256)
    letters[:-4][inner] = data[(starts[word] + place - 1)[inner]]
    coded, grams, total = _GRAM_BYTES[letters], [], np.zeros(len(word), np.uint64)
    for k in range(5):
        total = total * _U(0x100000001B3) + coded[k : k + len(word)]
        if k >= 2:
            rows = (mix(total + _U(k)) >> _U(48)).astype(np.int32)
            grams.append(np.where(place + k < sizes[word], rows, _ROWS))
    return (hashes >> _U(48)).astype(np.int32), np.array(grams), first


def windows(first):
    """(text, words) of all windows: a row of word numbers each, -1 past the end.  ``first``: words before each text."""
    n = np.diff(first)
    count = np.maximum(1, -(-(n - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(n)), count)
    start = first[:-1][text] + (np.arange(len(text)) - np.repeat(count.cumsum() - count, count)) * STRIDE
    at = start[:, None] + np.arange(WINDOW)
    return text, np.where(at < first[1:][text][:, None], at, -1)


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


class Network:
    """Weights in ``w``; every array of word inputs has a last row of zeros for places past the end."""

    def __init__(self, seed=0):
        draw = np.random.default_rng(seed)
        scale = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.w = {"word": np.zeros((_ROWS + 1, _DIM), np.float32), "gram": np.zeros((_ROWS + 1, _DIM), np.float32)}
        for way in "fb":
            self.w |= {f"in_{way}": scale(2 * _DIM, 3 * _HIDDEN), f"bias_{way}": np.zeros(3 * _HIDDEN, np.float32), f"state_{way}": scale(_HIDDEN, 3 * _HIDDEN)}
        self.w |= {"attend": scale(2 * _HIDDEN), "out": scale(2 * _HIDDEN), "out_bias": np.zeros(1, np.float32)}

    def inputs(self, features):
        """One row of word and character inputs per word."""
        rows, grams, first = features
        parts = self.w["gram"][grams[0]] + self.w["gram"][grams[1]] + self.w["gram"][grams[2]]
        return np.hstack([self.w["word"][rows], np.add.reduceat(parts, first)]) if len(rows) else np.zeros((0, 2 * _DIM), np.float32)

    def _layer(self, x, at, way, keep=None):
        """States (place, unit, window) of one direction."""
        gates = np.vstack([x @ self.w[f"in_{way}"] + self.w[f"bias_{way}"], np.zeros((1, 3 * _HIDDEN), np.float32)])
        state, weights = np.zeros((_HIDDEN, len(at)), np.float32), self.w[f"state_{way}"].T
        out = np.empty((WINDOW, _HIDDEN, len(at)), np.float32)
        for t in range(WINDOW) if way == "f" else reversed(range(WINDOW)):
            a, b = np.ascontiguousarray(gates[at[:, t]].T), weights @ state
            both = _sigmoid(a[: 2 * _HIDDEN] + b[: 2 * _HIDDEN])
            update, reset = both[:_HIDDEN], both[_HIDDEN:]
            new = np.tanh(a[2 * _HIDDEN :] + reset * b[2 * _HIDDEN :])
            if keep is not None:
                keep.append((t, state, update, reset, new, b[2 * _HIDDEN :]))
            after = new + update * (state - new)
            out[t] = state = np.where(at[:, t] >= 0, after, state)
        return out

    def logits(self, x, at, keep=None):
        """One logit per window of word rows ``at``."""
        kept = {"f": [], "b": []} if keep is not None else {"f": None, "b": None}
        states = np.concatenate([self._layer(x, at, way, kept[way]) for way in "fb"], axis=1)
        score = np.where(at.T >= 0, self.w["attend"] @ states, -1e9)
        share = np.exp(score - score.max(axis=0)) * (at.T >= 0)
        share = (share / np.maximum(share.sum(axis=0), 1e-9)).astype(np.float32)
        pooled = (share[:, None] * states).sum(axis=0)
        if keep is not None:
            keep.update(kept=kept, states=states, share=share, pooled=pooled)
        return self.w["out"] @ pooled + self.w["out_bias"][0]

    def gradients(self, features, at, labels):
        """{weight: (rows, gradient of the mean logistic loss)}."""
        x, c = self.inputs(features), {}
        d = ((_sigmoid(self.logits(x, at, c)) - labels) / len(at)).astype(np.float32)
        g = {"out": c["pooled"] @ d, "out_bias": d.sum(keepdims=True)}
        pooled = self.w["out"][:, None] * d
        along = (c["states"] * pooled).sum(axis=1)
        score = c["share"] * (along - (c["share"] * along).sum(axis=0))
        g["attend"] = (c["states"] * score[:, None]).sum(axis=(0, 2))
        states = c["share"][:, None] * pooled + score[:, None] * self.w["attend"][:, None]
        dx = np.zeros_like(x)
        for way, part in (("f", slice(0, _HIDDEN)), ("b", slice(_HIDDEN, None))):
            weights, gates = self.w[f"state_{way}"], np.empty((3 * _HIDDEN, WINDOW, len(at)), np.float32)
            g[f"state_{way}"], back = np.zeros_like(weights), np.zeros((_HIDDEN, len(at)), np.float32)
            for t, before, update, reset, new, recurrent in reversed(c["kept"][way]):
                total = states[t][part] + back
                moved = total * (at[:, t] >= 0)
                inner = moved * (1 - update) * (1 - new * new)
                open_ = moved * (before - new) * update * (1 - update)
                reset_ = inner * recurrent * reset * (1 - reset)
                gates[:, t] = np.concatenate([open_, reset_, inner])
                down = np.concatenate([open_, reset_, inner * reset])
                g[f"state_{way}"] += before @ down.T
                back = total - moved + moved * update + weights @ down
            gates = _summed(at.T.ravel() + 1, gates.reshape(3 * _HIDDEN, -1), len(x) + 1)[1:]
            g[f"in_{way}"], g[f"bias_{way}"] = x.T @ gates, gates.sum(axis=0)
            dx += gates @ self.w[f"in_{way}"].T
        g = {k: (slice(None), v) for k, v in g.items()}
        rows, grams, first = features
        there, at_row = np.unique(rows, return_inverse=True)
        g["word"] = there, _summed(at_row, dx[:, :_DIM].T, len(there))
        there, at_row = np.unique(grams, return_inverse=True)
        by_place = np.repeat(dx[:, _DIM:], np.diff(np.r_[first, grams.shape[1]]), axis=0).T
        total = sum(_summed(r, by_place, len(there)) for r in at_row.reshape(grams.shape))
        g["gram"] = there, total * (there < _ROWS)[:, None]
        return g


def _summed(rows, values, n):
    """Columns of ``values`` added up by row number: (n, len(values))."""
    return np.stack([np.bincount(rows, v, n) for v in values], axis=1).astype(np.float32)


def _distinct(data, starts, ends):
    """Features of the distinct words, and the number of each word among them."""
    hashes, at, number = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    return word_features(data, starts[at], ends[at], hashes), number


def _some(features, chosen):
    """The features of the chosen words."""
    rows, grams, first = features
    sizes = np.diff(np.r_[first, grams.shape[1]])[chosen]
    begin = np.r_[0, sizes.cumsum()[:-1]]
    return rows[chosen], grams[:, np.repeat(first[chosen] - begin, sizes) + np.arange(sizes.sum())], begin


def score_texts(network, data, offsets, block=2048):
    """The highest window logit of each text."""
    lower, starts, ends, first = words(data, offsets, LETTERS)
    features, number = _distinct(lower, starts, ends)
    x = network.inputs(features)
    number = np.r_[number, -1]
    text, at = windows(first)
    logits = np.concatenate([network.logits(x, number[at[i : i + block]]) for i in range(0, len(at), block)])
    return np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(first) - 1)))


def train(texts, labels, rounds=12, batch=256, rate=0.01, decay=1e-3, seed=0):
    """A network fitted to labelled texts by Adam; without both labels it knows only how common they are."""
    network, labels = Network(seed), np.array(labels, np.float32)
    if not 0 < labels.sum() < len(labels):
        network.w["out"][:] = 0
        network.w["out_bias"][0] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2))
        return network
    lower, starts, ends, first = words(*text_buffer(pa.array(texts, pa.large_string())), LETTERS)
    features, number = _distinct(lower, starts, ends)
    text, at = windows(first)
    at = np.r_[number, -1][at]
    draw, step = np.random.default_rng(seed), 0
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.w.items()}
    for turn in range(rounds):
        # One window of each toxic text and two of each other: any at first, then those that score highest.
        if turn < 2:
            rank = draw.random(len(at))
        elif turn % 2 == 0:
            x = network.inputs(features)
            rank = -np.concatenate([network.logits(x, at[i : i + 2048]) for i in range(0, len(at), 2048)])
        order = np.lexsort((rank, text))
        place = np.arange(len(at)) - np.searchsorted(text, text)
        chosen = draw.permutation(order[place < np.where(labels[text[order]] > 0, 1, 2)])
        for i in range(0, len(chosen), batch):
            own = chosen[i : i + batch]
            there, local = np.unique(at[own], return_inverse=True)
            local = local.reshape(len(own), WINDOW)
            if there[0] < 0:
                there, local = there[1:], local - 1
            step += 1
            for k, (there, g) in network.gradients(_some(features, there), local, labels[text[own]]).items():
                mean, square = moments[k]
                mean[there] += 0.1 * (g - mean[there])
                square[there] += 0.01 * (g * g - square[there])
                moved = mean[there] / (1 - 0.9**step) / (np.sqrt(square[there] / (1 - 0.99**step)) + 1e-6)
                network.w[k][there] -= rate * (moved + decay * network.w[k][there])
    return network


def labelled_sample(docs: DataFrame, labels: DataFrame, toxic: int = TOXIC_SAMPLE, clean: int = CLEAN_SAMPLE):
    """(texts, labels) of at most so many documents of either label, chosen by a hash of their ids."""
    order = F.xxhash64("doc_id")
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    ids = known.where("toxic = 1").orderBy(order, "doc_id").limit(toxic).union(known.where("toxic = 0").orderBy(order, "doc_id").limit(clean))
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_BYTES)
    rows = sorted(texts.join(F.broadcast(ids), "doc_id").collect())
    return [r.text for r in rows], [r.toxic for r in rows]


def _scored(network, batches):
    """(rows, their scores) of some rows with a ``text`` at a time."""
    for batch, data, offsets in text_slices(batches):
        yield batch, _sigmoid(score_texts(network, data, offsets).astype(np.float64))


def toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """(doc_id, score) for every document; a NULL text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        for batch, score in _scored(shared.value, batches):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(score)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def fold(doc_id="doc_id"):
    """0 to 4, fixed by the document's id; fold 0 is never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def trained_network(docs: DataFrame, labels: DataFrame) -> Network:
    """A network that has learned from labelled documents outside fold 0."""
    return train(*labelled_sample(docs, labels.where(fold() != 0)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) over the whole ``documents`` table."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    scored = toxicity(docs, trained_network(docs, read_table(spark, data_dir, "labels", ["doc_id", "toxic"])))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score under 0.5, told apart in one pass that moves no text between tasks."""
    shared = spark.sparkContext.broadcast(trained_network(docs, labels))

    def run(batches):
        for batch, score in _scored(shared.value, batches):
            yield batch.filter(pa.array(score < 0.5))

    return docs.mapInArrow(run, docs.schema)
