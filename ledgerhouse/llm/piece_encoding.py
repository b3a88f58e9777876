"""SentencePiece encoding and decoding by suffix-array matching.

For models of the byte-pair kind.  A slice of texts is cut into units that no
piece can cross, mostly a word with the space before it.  The slice's distinct
units are concatenated and indexed by a suffix array; a binary search
for every piece gives the range of its occurrences.  Each occurrence is an edge
from its first to its last position.  Edges are sorted by position and relaxed from
left to right: an edge extends the encoding that ends where it begins if byte-pair merging
would leave the two neighbouring pieces apart.  Exactly one edge into each
position passes, and following them back gives the encoding.

Results equal those of the SentencePiece library.
"""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerhouse.llm.textbytes import mix, span_hashes, text_slices
from ledgerhouse.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"

_U = np.uint64
_CHUNK = 8
#: High bytes of a key, by number of bytes that count.
_HEAD = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], dtype=np.uint64)


class PieceModel:
    """The pieces of a model file as arrays; byte strings hold a plain space for the space mark."""

    def __init__(self, path):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError(f"{path}: only byte-pair models that keep texts as they are and add a space in front are supported")
        normal = {p.piece.replace(SPACE, " "): i for i, p in enumerate(proto.pieces) if p.type in (1, 4)}
        if any(a != " " and b == " " for text in normal for a, b in zip(text, text[1:])):
            raise ValueError(f"{path}: pieces that go on after a space are not supported")
        self.size = len(proto.pieces)
        self.byte_ids = np.zeros(256, np.int32)
        for i, p in enumerate(proto.pieces):
            if p.type == 6:
                self.byte_ids[int(p.piece[1:-1], 16)] = i

        # One row more than pieces: a character that is no piece.  Characters come before every merge.
        self.rank = np.full(self.size + 1, -1, np.int64)
        order = {s: r for r, s in enumerate(sorted({-p.score for p in proto.pieces}))}
        for text, i in normal.items():
            if len(text) > 1:
                self.rank[i] = order[-proto.pieces[i].score]
        self.left, self.right = np.arange(self.size + 1), np.arange(self.size + 1)
        ranks, pairs, made = self.rank.tolist(), {}, []
        for text, i in normal.items():
            parts = [(normal[text[:k]], normal[text[k:]]) for k in range(1, len(text)) if text[:k] in normal and text[k:] in normal]
            pairs |= dict.fromkeys(parts, i)
        for text, i in normal.items():
            if len(text) > 1:
                symbols = self._merged([normal.get(c, self.size) for c in text], pairs, ranks, i)
                if len(symbols) != 2:
                    continue
                self.left[i], self.right[i] = symbols
            made.append((text.encode(), i))
        keys = np.array([a * (self.size + 1) + b for a, b in pairs], np.int64)
        self.pair_keys, self.pair_pieces = np.sort(keys), np.array(list(pairs.values()))[np.argsort(keys)]

        made.sort()
        self.ids = np.array([i for _, i in made], np.int32)
        self.lengths = np.array([len(t) for t, _ in made])
        chunks = -(-self.lengths.max() // _CHUNK)
        padded = np.frombuffer(b"".join(t.ljust(chunks * _CHUNK, b"\0") for t, _ in made), ">u8").astype(np.uint64)
        self.keys = padded.reshape(len(made), chunks)
        self.single = np.array([len(t.decode()) == 1 for t, _ in made])
        #: ASCII characters that stand alone in every encoding
        self.alone = np.zeros(256, bool)
        self.alone[:128] = [chr(c) != " " and not any(chr(c) in t for t in normal if len(t) > 1) for c in range(128)]

        surface = [b""] * (self.size + 1)
        for text, i in normal.items():
            surface[i] = text.encode()
        for b, i in enumerate(self.byte_ids.tolist()):
            surface[i] = bytes([b])
        self.surface_sizes = np.array([len(s) for s in surface])
        self.surface_first = np.r_[0, self.surface_sizes.cumsum()]
        self.surface = np.frombuffer(b"".join(surface), np.uint8)

    @staticmethod
    def _merged(symbols, pairs, ranks, but):
        """The last two symbols that merging reaches before it makes piece ``but``."""
        while len(symbols) > 2:
            found = [(ranks[p], k) for k, pair in enumerate(zip(symbols, symbols[1:])) if (p := pairs.get(pair, but)) != but]
            if not found:
                break
            k = min(found)[1]
            symbols[k : k + 2] = [pairs[symbols[k], symbols[k + 1]]]
        return symbols

    def _joined(self, a, b):
        """The piece made of two pieces, or -1."""
        keys = a * (self.size + 1) + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_pieces[at], -1)

    def stay_apart(self, a, b):
        """Whether merging the text of pieces a and b gives just these two.

        Goes back in time, undoing the later of the two merges that made the
        pieces at the border.  The border falls if the two there at some moment
        would have been merged before the next merge on either side; of equal
        merges the leftmost comes first.
        """
        apart, todo = np.ones(len(a), bool), np.arange(len(a))
        never = np.iinfo(np.int64).max
        next_a = next_b = np.full(len(a), never)
        while len(todo):
            joined = self._joined(a, b)
            rank = np.where(joined >= 0, self.rank[joined], never)
            falls = (rank < next_a) & (rank <= next_b) & (joined >= 0)
            apart[todo[falls]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            on = ~falls & (np.maximum(rank_a, rank_b) >= 0)
            undo_a = rank_a > rank_b
            next_a, next_b = np.where(undo_a, rank_a, next_a)[on], np.where(undo_a, next_b, rank_b)[on]
            a, b = np.where(undo_a, self.right[a], a)[on], np.where(undo_a, b, self.left[b])[on]
            todo = todo[on]
        return apart


class Encoder:
    """Encodes slices of texts; remembers which neighbours stay apart."""

    def __init__(self, model, memory=1 << 21):
        self.model, self.known = model, np.full(memory, -1, np.int64)

    def _apart(self, a, b):
        keys = a.astype(np.int64) * (self.model.size + 1) + b
        slots = (mix(keys.astype(np.uint64)) & _U(len(self.known) - 1)).astype(np.int64)
        kept = self.known[slots]
        new = np.flatnonzero(kept >> 1 != keys)
        if len(new):
            some, at = np.unique(keys[new], return_inverse=True)
            apart = self.model.stay_apart(*np.divmod(some, self.model.size + 1))[at]
            kept[new] = keys[new] * 2 + apart
            self.known[slots[new]] = kept[new]
        return (kept & 1).astype(bool)

    def _edges(self, text, ends):
        """(first position, position after, piece) of every occurrence of a piece inside a unit."""
        m, n = self.model, len(text)
        rest = ends - np.arange(n)
        padded = np.r_[text, np.zeros(_CHUNK, np.uint8)]
        whole = np.lib.stride_tricks.sliding_window_view(padded, _CHUNK)[:n]
        keys = np.r_[np.ascontiguousarray(whole).view(">u8")[:, 0].astype(np.uint64) & _HEAD[np.minimum(rest, _CHUNK)], _U(0)]

        def chunk(at, k):
            """The k-th eight bytes of the suffixes at ``at``, zeros after the unit's end."""
            return keys[np.where(rest[at] > k * _CHUNK, at + k * _CHUNK, n)]

        suffixes = np.argsort(keys[:n])
        first = keys[suffixes]
        # Suffixes with equal first bytes are in no order yet; only those that go on need one.
        same = first[1:] == first[:-1]
        tied = np.flatnonzero((np.r_[same, False] | np.r_[False, same]) & (first & _U(255) != 0))
        if len(tied):
            own = suffixes[tied]
            suffixes[tied] = own[np.lexsort([chunk(own, k) for k in range(m.keys.shape[1] - 1, 0, -1)] + [first[tied]])]

        low = np.searchsorted(first, m.keys[:, 0])
        high = np.searchsorted(first, m.keys[:, 0] | ~_HEAD[np.minimum(m.lengths, _CHUNK)], "right")
        for k in range(1, m.keys.shape[1]):
            longer = np.flatnonzero((m.lengths > k * _CHUNK) & (low < high))
            wanted = m.keys[longer, k]
            last = wanted | ~_HEAD[np.minimum(m.lengths[longer] - k * _CHUNK, _CHUNK)]
            low[longer], high[longer] = (
                self._bisect(lambda at: chunk(suffixes[at], k) < wanted, low[longer], high[longer]),
                self._bisect(lambda at: chunk(suffixes[at], k) <= last, low[longer], high[longer]),
            )
        count = np.maximum(high - low, 0)
        piece = np.repeat(np.arange(len(count)), count)
        start = suffixes[np.arange(len(piece)) + np.repeat(low - (count.cumsum() - count), count)]

        lead = (text & 0xC0) != 0x80
        lead[start[m.single[piece]]] = False
        other = np.flatnonzero(lead)
        size = np.searchsorted([0xC0, 0xE0, 0xF0], text[other], "right") + 1
        return np.r_[start, other], np.r_[start + m.lengths[piece], other + size], np.r_[m.ids[piece], np.full(len(other), m.size, np.int32)]

    @staticmethod
    def _bisect(goes_on, low, high):
        """The first place in each range for which ``goes_on`` is false."""
        while (open_ := low < high).any():
            middle = np.minimum((low + high) // 2, high - 1).clip(0)
            up = goes_on(middle) & open_
            low, high = np.where(up, middle + 1, low), np.where(open_ & ~up, middle, high)
        return low

    def _units(self, text, first, ends):
        """(pieces, pieces before each unit) of units that lie one after another in ``text``."""
        begin, after, piece = self._edges(text, np.repeat(ends, ends - first))
        place = begin - np.repeat(first, ends - first)[begin]
        # Sorting by place in the unit lets all units be relaxed side by side.
        order = np.argsort(place.astype(np.uint16) if place.max() < 1 << 16 else place, kind="stable")
        begin, after, piece, place = begin[order], after[order], piece[order], place[order]
        # The piece that ends with each byte in the encoding of what its unit holds so far.
        into, width = np.full(len(text), -1, np.int32), np.zeros(len(text), np.int64)
        cuts = np.searchsorted(place, np.arange(place[-1] + 2))
        for k, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])):
            a, t = begin[i:j], piece[i:j]
            passed = self._apart(into[a - 1], t) if k else np.ones(j - i, bool)
            last = after[i:j][passed] - 1
            into[last], width[last] = t[passed], last + 1 - a[passed]
        found = np.full(len(text), -1, np.int32)
        at, begins = ends - 1, first
        while len(at):
            start = at - width[at] + 1
            found[start] = into[at]
            on = start > begins
            at, begins = start[on] - 1, begins[on]
        taken = np.flatnonzero(found >= 0)
        return found[taken], np.searchsorted(taken, np.r_[first, len(text)]), taken

    def encode(self, data, offsets):
        """(piece ids, pieces before each text) of texts given as bytes and offsets."""
        m, sizes = self.model, np.diff(offsets)
        # A space in front of every text that is not empty.
        shift = np.r_[0, (sizes > 0).cumsum()]
        text, offsets = np.full(len(data) + shift[-1], 0x20, np.uint8), offsets + shift
        text[np.arange(len(data)) + np.repeat(shift[1:], sizes)] = data
        if not len(text):
            return np.zeros(0, np.int32), offsets
        space, alone = text == 0x20, m.alone[text]
        opens = np.r_[True, (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1]]
        opens[offsets[:-1][sizes > 0]] = True
        first = np.flatnonzero(opens)
        ends = np.r_[first[1:], len(text)]
        _, example, unit = np.unique(span_hashes(text, first, ends), return_index=True, return_inverse=True)

        length = (ends - first)[example]
        begin = np.r_[0, length.cumsum()[:-1]]
        distinct = text[np.arange(length.sum()) + np.repeat(first[example] - begin, length)]
        pieces, before, taken = self._units(distinct, begin, begin + length)
        # Characters that are no piece become their bytes.
        other = pieces == m.size
        if other.any():
            size = np.where(other, np.diff(np.r_[taken, len(distinct)]), 1)
            spread = np.repeat(np.arange(len(pieces)), size)
            at = taken[spread] + np.arange(len(spread)) - np.repeat(size.cumsum() - size, size)
            before = np.r_[0, size.cumsum()][before]
            pieces = np.where(other[spread], m.byte_ids[distinct[at]], pieces[spread])
        count = np.diff(before)[unit]
        total = np.r_[0, count.cumsum()]
        return pieces[np.arange(total[-1]) + np.repeat(before[unit] - total[:-1], count)], total[np.searchsorted(first, offsets)]


def decode(model, pieces, offsets):
    """(bytes, offsets) of encoded texts, without the space that encoding puts in front."""
    size = model.surface_sizes[pieces]
    total = np.r_[0, size.cumsum()]
    text = model.surface[np.arange(total[-1]) + np.repeat(model.surface_first[pieces] - total[:-1], size)]
    offsets = total[offsets]
    front = offsets[:-1][np.diff(offsets) > 0]
    front = front[text[front] == 0x20]
    keep = np.ones(len(text), bool)
    keep[front] = False
    return text[keep], offsets - np.searchsorted(front, offsets)


def _plain(batches):
    """Batches with a column ``_plain``: the text with the space mark itself turned into a space, which is how the model reads it."""
    for batch in batches:
        texts = batch.column("text")
        if pc.any(pc.match_substring(texts, SPACE)).as_py():
            texts = pc.replace_substring(texts, SPACE, " ")
        yield batch.append_column("_plain", texts)


def model_path(folder=None):
    """The model file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


_latest = []


def _encoder(model):
    """The process's encoder for ``model``, which gets faster with every task."""
    if not _latest or _latest[0].model is not model:
        _latest[:] = [Encoder(model)]
    return _latest[0]


def encoded(docs: DataFrame, path: str = None, keep=()) -> DataFrame:
    """(doc_id, n_pieces, pieces, round_trip) for every document, after ``doc_id`` its columns to ``keep``.

    ``pieces`` are the ids of the whole text; NULL and empty texts have none.
    ``round_trip`` says whether decoding them gives the text back, with the
    space mark U+2581 read as a space.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel(path or model_path()))

    def run(batches):
        model = shared.value
        encoder = _encoder(model)
        for batch, data, offsets in text_slices(_plain(batches), "_plain"):
            pieces, before = encoder.encode(data, offsets)
            again, ends = decode(model, pieces, before)
            same = np.diff(ends) == np.diff(offsets)
            if not (same.all() and (again == data).all()):
                same &= [again[a:b].tobytes() == data[c:d].tobytes() for a, b, c, d in zip(ends, ends[1:], offsets, offsets[1:])]
            yield pa.record_batch(
                {c: batch.column(c) for c in ("doc_id", *keep)}
                | {
                    "n_pieces": pa.array(np.diff(before), pa.int64()),
                    "pieces": pa.ListArray.from_arrays(before.astype(np.int32), pa.array(pieces, pa.int32())),
                    "round_trip": pa.array(same),
                }
            )

    made = T.StructType.fromDDL("doc_id long, n_pieces long, pieces array<int>, round_trip boolean").fields
    schema = T.StructType([made[0], *(docs.schema[c] for c in keep), *made[1:]])
    return docs.select("doc_id", "text", *(c for c in keep if c != "text")).mapInArrow(run, schema)


def decoded(rows: DataFrame, path: str = None) -> DataFrame:
    """(doc_id, text) from rows with ``pieces``; NULL pieces give an empty text, as do control pieces."""
    shared = rows.sparkSession.sparkContext.broadcast(PieceModel(path or model_path()))

    def run(batches):
        for batch in batches:
            lists = batch.column("pieces").fill_null([])
            pieces = lists.flatten().to_numpy(zero_copy_only=False)
            text, ends = decode(shared.value, pieces, np.r_[0, pc.list_value_length(lists).to_numpy(zero_copy_only=False).cumsum()].astype(np.int64))
            texts = [text[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return rows.select("doc_id", "pieces").mapInArrow(run, "doc_id long, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table as piece ids."""
    return encoded(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
