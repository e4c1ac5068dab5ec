"""Score documents with a gated recurrent language model trained on the corpus.

The model reads a document unit by unit and predicts each next unit in two steps, its class and
the unit within the class. The most frequent words are units of their own; any other word is spelled
as pieces learned from the corpus, down to single bytes, so that every word of any language is
predicted by its own spelling and every text has a probability. Training visits every
training document once: tasks train on their own documents by truncated backpropagation, and the
parameters are averaged between rounds.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.stored import stored, table
from lakeload.llm.sums import summed

END = b"\n"  # no word holds white space
CLASSES, CLASS_SIZE = 64, 64
EMBEDDED, HIDDEN = 16, 16
WINDOW = 64
ROUNDS = 3
#: Words whose counts every task holds; the counts of all others are joined.
HELD_WORDS = 1 << 17
_END_ID = 1
#: Pieces for spelling, single bytes included, and the passes over all distinct words that find them.
PIECES, PIECE_PASSES, LONGEST_PIECE = 1024, 8, 10
#: Ends every spelled word; words hold no white space.
_WORD_END = b" "
KEPT_WORDS, _LONGEST_KEPT = 400_000, 40
#: Rows of one class that are multiplied at once, and the blocks of them whose probabilities fit a processor's cache.
_BLOCK, _TOGETHER = 32, 64
_SIZES = {"embed": (CLASSES * CLASS_SIZE, EMBEDDED), "wx": (EMBEDDED, 3 * HIDDEN), "wh": (HIDDEN, 3 * HIDDEN), "b": (3 * HIDDEN,),
          "wc": (HIDDEN + 1, CLASSES), "ww": (CLASSES, HIDDEN + 1, CLASS_SIZE)}  # biases last
_LENGTH = sum(math.prod(s) for s in _SIZES.values())


class RecurrentModel:
    """A gated recurrent unit with a class-factored softmax, on one flat parameter vector."""

    def __init__(self, flat: np.ndarray):
        self.flat = np.array(flat, np.float32)
        self.p = self._views(self.flat)
        self._mean, self._square, self._steps = np.zeros_like(self.flat), np.zeros_like(self.flat), 0

    @staticmethod
    def _views(flat: np.ndarray) -> dict[str, np.ndarray]:
        views, at = {}, 0
        for name, shape in _SIZES.items():
            views[name] = flat[at:at + math.prod(shape)].reshape(shape)
            at += math.prod(shape)
        return views

    @classmethod
    def initial(cls, counts: np.ndarray) -> np.ndarray:
        """Small random weights; output biases that alone give the words' frequencies."""
        flat = np.random.default_rng(7).normal(0, 0.1, _LENGTH).astype(np.float32)
        p = cls._views(flat)
        by_class = ((counts + 1e-3) / (counts + 1e-3).sum()).reshape(CLASSES, CLASS_SIZE)
        p["wc"][:], p["ww"][:], p["b"][:] = 0, 0, 0
        p["wc"][-1] = np.log(by_class.sum(axis=1))
        p["ww"][:, -1] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        return flat

    def window(self, state: np.ndarray, before: np.ndarray, words: np.ndarray, real: np.ndarray, learn: bool = False,
               first: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of ``words`` (documents x steps) and the state (units x documents) after them.

        ``before`` holds the word ahead of each; places where ``real`` is false count nothing, and where
        ``first`` is true another document starts. While it learns, the model gives no probabilities.
        """
        p, (n, steps), h = self.p, words.shape, HIDDEN
        before = np.ascontiguousarray(before.T)  # so that each step lies together
        half = np.repeat(np.float32([0.5, 1]), [2 * h, h])  # a sigmoid is a tanh of half its input
        inputs = np.column_stack([p["embed"], np.ones(len(p["embed"]), np.float32)]).take(before, axis=0)
        gates = (np.vstack([p["wx"], p["b"]]) * half).T @ inputs.transpose(0, 2, 1)
        from_state = np.ascontiguousarray((p["wh"] * half).T)
        fresh_at = [()] * steps if first is None else [np.flatnonzero(f) if f.any() else () for f in first.T]
        states = np.empty((steps + 1, h, n), np.float32)
        recurrent = np.empty((steps if learn else 1, 3 * h, n), np.float32)
        states[0] = state
        for t in range(steps):
            if len(fresh_at[t]):
                states[t][:, fresh_at[t]] = 0
            now, ahead, past = gates[t], states[t + 1], recurrent[t if learn else 0]
            np.matmul(from_state, states[t], out=past)
            both, fresh = now[:2 * h], now[2 * h:]
            both += past[:2 * h]
            np.tanh(both, out=both)
            both *= 0.5
            both += 0.5
            fresh += np.multiply(both[:h], past[2 * h:], out=ahead)
            np.tanh(fresh, out=fresh)
            np.subtract(states[t], fresh, out=ahead)
            ahead *= both[h:]
            ahead += fresh
        scores, d_states, grads = self._output(states[1:], words.T, real.T, learn)
        if learn and real.any():
            self._learn(before, inputs, states, gates, recurrent[:, 2 * h:], fresh_at, d_states, grads, int(np.count_nonzero(real)))
        return np.zeros(words.shape) if learn else scores.T, states[-1]

    def _output(self, states: np.ndarray, words: np.ndarray, real: np.ndarray, learn: bool):
        """Log-probabilities of ``words``, or the loss's slope by state and by parameter.

        Words are sorted into blocks of one class each; ``slots`` names the place of each row of a
        block, and rows left over point to a last, empty place."""
        p, (steps, h, n) = self.p, states.shape
        places = np.flatnonzero(real)
        wanted = words.reshape(-1)[places].astype(np.int16)
        order = np.argsort(wanted, kind="stable")
        counts = np.bincount(wanted // CLASS_SIZE, minlength=CLASSES)
        blocks = -(-counts // _BLOCK)
        classes = np.repeat(np.arange(CLASSES), blocks)
        rows = np.arange(len(order)) + np.repeat(np.cumsum(blocks * _BLOCK) - blocks * _BLOCK - np.cumsum(counts) + counts, counts)
        slots, inner = np.full(len(classes) * _BLOCK, steps * n), np.zeros(len(classes) * _BLOCK, np.intp)
        slots[rows], inner[rows] = places[order], wanted[order] % CLASS_SIZE

        seen = np.zeros((steps * n + 1, h + 1), np.float32)
        seen[:-1, :h].reshape(steps, n, h)[:] = states.transpose(0, 2, 1)
        seen[:-1, h] = 1  # for the biases
        out = np.zeros((len(slots) + 1, h), np.float32) if learn else np.zeros(len(slots) + 1)
        flat = np.zeros(_LENGTH if learn else 0, np.float32)
        grads = self._views(flat) if learn else {}
        large = [_may_overflow(p["wc"]), _may_overflow(p["ww"])]
        for at in range(0, len(classes), _TOGETHER):
            of, part = classes[at:at + _TOGETHER], slice(at * _BLOCK, (at + _TOGETHER) * _BLOCK)
            each, found = seen.take(slots[part], axis=0).reshape(-1, _BLOCK, h + 1), 0
            for name, weights, column, big in (("wc", p["wc"][None], np.repeat(of, _BLOCK), large[0]), ("ww", p["ww"][of], inner[part], large[1])):
                values, slopes = _log_softmax(each, weights, column, big, learn)
                found = found + values
                if learn and name == "wc":
                    grads[name] += slopes.sum(axis=0)
                elif learn:
                    some = np.flatnonzero(np.bincount(of))
                    grads[name][some] += ((some[:, None] == of).astype(np.float32) @ slopes.transpose(1, 0, 2)).transpose(1, 0, 2)
            out[part.start:part.start + len(found)] = found
        back = np.full(steps * n, len(slots))
        back[places[order]] = rows
        out = out.take(back, axis=0)
        return (None, _swapped(out.reshape(steps, n, h)), (flat, grads)) if learn else (out.reshape(steps, n), None, None)

    def _learn(self, before, inputs, states, gates, candidates, fresh_at, d_states, grads, count) -> None:
        p, (flat, g), h = self.p, grads, HIDDEN
        reset, keep, fresh = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:]
        left = 1 - keep
        by_keep = (states[:-1] - fresh) * keep * left
        by_fresh = np.multiply(left, 1 - fresh * fresh, out=left)
        by_reset = candidates * reset * (1 - reset)
        # slopes of the recurrent candidate, reset, keep and fresh: the first three reach the last state, the last three the input
        slopes = np.empty((len(gates), 4 * h, before.shape[1]), np.float32)
        from_state, d_next = np.roll(p["wh"], h, axis=1), np.zeros_like(states[0])
        for t in reversed(range(len(gates))):
            d, now = d_states[t], slopes[t]
            d += d_next
            d_fresh = np.multiply(d, by_fresh[t], out=now[3 * h:])
            np.multiply(d_fresh, reset[t], out=now[:h])
            np.multiply(d_fresh, by_reset[t], out=now[h:2 * h])
            np.multiply(d, by_keep[t], out=now[2 * h:3 * h])
            np.matmul(from_state, now[:3 * h], out=d_next)
            d *= keep[t]
            d_next += d
            if len(fresh_at[t]):
                d_next[:, fresh_at[t]] = 0
        g["wh"][:] = np.roll((states[:-1] @ slopes[:, :3 * h].transpose(0, 2, 1)).sum(axis=0), -h, axis=1)
        d_inputs = slopes[:, h:]
        by_input = (d_inputs @ inputs).sum(axis=0).T
        g["wx"][:], g["b"][:] = by_input[:-1], by_input[-1]
        before, columns = before.reshape(-1), p["wx"] @ d_inputs
        for unit in range(EMBEDDED):
            g["embed"][:, unit] = np.bincount(before, columns[:, unit].reshape(-1), len(g["embed"]))
        flat *= 1 / count
        self._step(flat)

    def _step(self, grad: np.ndarray, rate: float = 0.003) -> None:
        """One Adam step on a clipped gradient."""
        square = grad * grad
        clip = min(1.0, 1.0 / max(1e-9, math.sqrt(float(square.sum()))))
        self._steps += 1
        self._mean *= 0.9
        self._mean += np.multiply(grad, 0.1 * clip, out=grad)
        self._square *= 0.99
        self._square += np.multiply(square, 0.01 * clip * clip, out=square)
        change = np.sqrt(self._square, out=square)
        change += 1e-8
        np.divide(self._mean, change, out=change)
        change *= rate * math.sqrt(1 - 0.99 ** self._steps) / (1 - 0.9 ** self._steps)
        self.flat -= change

    def documents(self, texts: list[np.ndarray], learn: bool = False, together: int = 256) -> np.ndarray:
        """Log-probability of whole documents; the state runs on from window to window.

        Documents stand one after another in up to ``together`` lanes, which are read side by side. There
        are only as many lanes as are about as long as the longest document, so that none runs on alone."""
        lengths = np.array([len(t) for t in texts], np.intp)
        lanes = _lanes(lengths, min(together, int(lengths.sum()) // max(1, int(lengths.max(initial=0)))))
        if learn:
            rng = np.random.default_rng(len(texts))
            for lane in lanes:
                rng.shuffle(lane)
        order = np.fromiter(chain.from_iterable(lanes), np.intp)
        if not len(order):
            return np.zeros(len(texts))
        words = np.concatenate([texts[k] for k in order])
        before, first = np.empty_like(words), np.zeros(len(words), bool)
        first[np.cumsum(lengths[order]) - lengths[order]] = True
        before[1:] = words[:-1]
        before[first] = _END_ID
        sizes = np.array([lengths[lane].sum() for lane in lanes])
        starts, scores = np.cumsum(sizes) - sizes, np.zeros(len(words))
        state = np.zeros((HIDDEN, len(lanes)), np.float32)
        for at in range(0, int(sizes[0]), WINDOW):
            active = int(np.searchsorted(-sizes, -at))
            steps = np.arange(at, min(at + WINDOW, int(sizes[0])))[:, None]
            real = steps < sizes[:active]
            places = np.where(real, starts[:active] + steps, 0)
            found, state = self.window(state[:, :active], before[places].T, words[places].T, real.T, learn, first[places].T)
            if not learn:
                scores[places[real]] = found.T[real]
        return np.bincount(np.repeat(order, lengths[order]), scores, len(texts))


def _lanes(lengths: np.ndarray, most: int) -> list[list[int]]:
    """Documents that are not empty, dealt to at most ``most`` lanes of similar length, the longest lane first."""
    heap: list[tuple[int, int]] = []
    lanes: list[list[int]] = []
    for k in np.argsort(-lengths, kind="stable").tolist():
        if not lengths[k]:
            break
        if len(lanes) < most:
            heapq.heappush(heap, (int(lengths[k]), len(lanes)))
            lanes.append([k])
        else:
            size, lane = heap[0]
            heapq.heapreplace(heap, (size + int(lengths[k]), lane))
            lanes[lane].append(k)
    return [lanes[lane] for _, lane in sorted(heap, reverse=True)]


def _swapped(x: np.ndarray) -> np.ndarray:
    """Steps x documents x units as steps x units x documents, or back."""
    return np.ascontiguousarray(x.transpose(0, 2, 1))


def _may_overflow(weights: np.ndarray) -> bool:
    """States lie within -1 and 1, so this bounds all logits."""
    return float((np.abs(weights[..., :-1, :]).sum(axis=-2) + weights[..., -1, :]).max()) > 60


def _log_softmax(seen: np.ndarray, weights: np.ndarray, wanted: np.ndarray, large: bool, learn: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of the wanted column of each row; or, to learn from, the loss's slope by ``seen`` and by ``weights``."""
    odds = seen @ weights
    if large:
        odds -= odds.max(axis=-1, keepdims=True)
    flat, at = odds.reshape(-1), np.arange(0, odds.size, odds.shape[-1]) + wanted
    picked = None if learn else flat[at]
    np.exp(odds, out=odds)
    total = odds @ np.ones(odds.shape[-1], np.float32)
    if not learn:
        return picked - np.log(total.reshape(-1)), None
    flat[at] -= total.reshape(-1)
    share = (1 / total)[..., None]
    by_seen = odds @ weights[:, :-1].transpose(0, 2, 1)
    by_seen *= share
    return by_seen.reshape(-1, by_seen.shape[-1]), (seen * share).transpose(0, 2, 1) @ odds


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, then the end."""
    return [*(text or b"").lower().split(), END]


def spell(word: bytes, pieces: Iterable[bytes]) -> list[bytes]:
    """``word`` and its end as the longest pieces from left to right."""
    spelled, at, out = word + _WORD_END, 0, []
    while at < len(spelled):
        end = min(at + LONGEST_PIECE, len(spelled))
        while spelled[at:end] not in pieces:
            end -= 1
        out.append(spelled[at:end])
        at = end
    return out


class Speller:
    """Spells many words at once, like ``spell``: finds the longest piece at every place, then goes from piece to piece."""

    def __init__(self, pieces: list[bytes]):
        nodes: list[dict[int, int]] = [{}]
        ends = [-1]
        for i, piece in enumerate(pieces):
            at = 0
            for byte in piece:
                if byte not in nodes[at]:
                    nodes[at][byte] = len(nodes)
                    nodes.append({})
                    ends.append(-1)
                at = nodes[at][byte]
            ends[at] = i
        self._next, self._ends = np.zeros((len(nodes), 256), np.int32), np.array(ends)
        for at, after in enumerate(nodes):
            self._next[at, list(after)] = list(after.values())
        self.lengths = np.array([len(p) for p in pieces])

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """The pieces' numbers for all words, one after another; each word's last piece ends with its end."""
        text = np.frombuffer(_WORD_END.join([*words, b""]), np.uint8)
        found, places, nodes = np.zeros(len(text), np.int64), np.arange(len(text)), np.zeros(len(text), np.int32)
        for ahead in range(LONGEST_PIECE):
            if ahead:
                places, nodes = places[places < len(text) - ahead], nodes[places < len(text) - ahead]
            nodes = self._next[nodes, text[places + ahead]]
            on = nodes > 0
            places, nodes = places[on], nodes[on]
            ends = self._ends[nodes]
            found[places[ends >= 0]] = ends[ends >= 0]
        steps, at, starts = self.lengths[found].tolist(), 0, []
        while at < len(steps):
            starts.append(at)
            at += steps[at]
        return found[starts]


def _neighbours(words: DataFrame, pieces: list[bytes], at_once: int = 20_000) -> DataFrame:
    """``word, n``: how often two neighbouring pieces make up ``word``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller, n = Speller(pieces), len(pieces)
        last = np.array([p.endswith(_WORD_END) for p in pieces])
        counts = np.zeros(n * n, np.int64)
        for batch in batches:
            for at in range(0, len(batch), at_once):
                spelled = speller(batch.column(0).slice(at, at_once).to_pylist())
                a, b = spelled[:-1], spelled[1:]
                near = ~last[a] & (speller.lengths[a] + speller.lengths[b] <= LONGEST_PIECE)
                pairs, times = np.unique(a[near] * n + b[near], return_counts=True)
                counts[pairs] += times
        pairs = np.flatnonzero(counts)
        joined = [pieces[k // n] + pieces[k % n] for k in pairs.tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(joined, pa.binary()), pa.array(counts[pairs])], ["word", "n"])

    return words.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_pieces(words: DataFrame) -> list[bytes]:
    """All single bytes, and the sequences that merging frequent neighbours gives.

    ``words`` has one column and is read whole in every pass, which spells each word with the pieces found
    so far and merges the neighbours that stand together most often."""
    pieces = [bytes([b]) for b in range(256)]
    for left in range(PIECE_PASSES, 0, -1):
        merged = _neighbours(words, list(pieces)).where("n > 1").orderBy(F.desc("n"), "word").limit((PIECES - len(pieces)) // left)
        pieces += [bytes(r.word) for r in merged.collect()]
    return pieces


class Units(dict):
    """The model's units for each word: its own, or those of the longest pieces from left to right."""

    def __init__(self, words: list[bytes], pieces: list[bytes]):
        super().__init__({END: (_END_ID,)})
        self._pieces = {p: i + 2 for i, p in enumerate(pieces)}
        self.update((w, (i + 2 + len(pieces),)) for i, w in enumerate(words))
        self._most = len(self) + KEPT_WORDS

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        out = tuple(map(self._pieces.__getitem__, spell(word, self._pieces)))
        if len(word) <= _LONGEST_KEPT and len(self) < self._most:
            self[word] = out
        return out

    def text(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(chain.from_iterable(map(self.__getitem__, words)), np.int16)


def held_out(doc_id: int | None) -> bool:
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 7 == 2


def word_counts(texts: DataFrame, at_once: int = 500_000) -> DataFrame:
    """``word, n`` over the only column of ``texts``, counted where they lie before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) > at_once:
                    yield flush()
                    counts.clear()
        yield flush()

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    The documents that are not held out (by a checksum of their id) train the model. ``base_score``
    is the log10 probability under add-one word frequencies, ``score`` that under the recurrent
    model. A null or empty text is its end alone; null ids belong to the training documents, and
    rows with equal ids are scored one by one. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    crc = F.crc32(F.coalesce(F.col(id_col).cast("long").cast("string"), F.lit("")).cast("binary"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    counts = stored(word_counts(docs.where(crc % 7 != 2).select(F.col(text_col).cast("binary"))), "word-counts")
    n_all, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = [(bytes(r.word), r.n) for r in counts.orderBy(F.desc("n"), "word").limit(HELD_WORDS).collect()]

    pieces = learn_pieces(counts.where(F.col("word") != END).select("word"))
    known = [w for w, _ in frequent if w != END][:CLASSES * CLASS_SIZE - 2 - len(pieces)]
    shared = spark.sparkContext.broadcast(({w: k for k, (w, _) in enumerate(frequent)}, np.log10([*(n + 1 for _, n in frequent), 1]), known, pieces))

    spelled = stored(_spelled(rows, shared), "spelled-documents")
    flat = _train(spelled.where("not held_out"), RecurrentModel.initial(_unit_counts(counts, shared)))
    scored = stored(_score(spelled, flat), "language-model-scores")
    others = spelled.select("row", F.explode("others").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more_log"))
    more = F.coalesce("more_log", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("count_log") + more - F.col("n_tokens") * math.log10(n_all + distinct + 1)).alias("base_score"),
        F.col("model_log").alias("score"))


def _places(words: list[bytes], places: dict[bytes, int]) -> np.ndarray:
    """The place of each word among the held ones, -1 for any other."""
    return np.fromiter(map(places.get, words, repeat(-1)), np.intp, len(words))


def _unit_counts(counts: DataFrame, shared) -> np.ndarray:
    """How often each unit occurs in all training words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, total = Units(*shared.value[2:]), np.zeros(CLASSES * CLASS_SIZE)
        for batch in batches:
            spelled = [units[w] for w in batch.column(0).to_pylist()]
            times = np.repeat(batch.column(1).to_numpy(), list(map(len, spelled)))
            total += np.bincount(np.fromiter(chain.from_iterable(spelled), np.intp), times, len(total))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["values"])

    return summed(counts.select("word", "n").mapInArrow(run, "values binary"), CLASSES * CLASS_SIZE)


def _spelled(rows: DataFrame, shared) -> DataFrame:
    """Each document's ``units``, sums over the held counts, and the ``others`` words whose counts are missing."""
    kinds = {"row": pa.int64(), "id": pa.int64(), "held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(),
             "count_log": pa.float64(), "others": pa.list_(pa.binary()), "units": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (places, logs, *known), row = shared.value, TaskContext.get().partitionId() << 40
        units = Units(*known)
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = tokens(text.as_py())
                held = _places(words, places)
                others = [words[k] for k in np.flatnonzero(held < 0)]
                found.append((row, doc_id, held_out(doc_id), len(words), len(words) - len(others), float(logs[held].sum()), others,
                              units.text(words).tobytes()))
                row += 1
            columns = zip(*found) if found else [[] for _ in kinds]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    return rows.mapInArrow(run, "row long, id long, held_out boolean, n_tokens long, n_known long, "
                                "count_log double, others array<binary>, units binary")


def _unit_arrays(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(u.as_buffer(), np.int16) for u in column]


def _train(spelled: DataFrame, flat: np.ndarray) -> np.ndarray:
    """Each round trains on its share of the documents and averages the tasks' parameters."""
    for turn in range(ROUNDS):
        start = spelled.sparkSession.sparkContext.broadcast(flat)

        def run(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            model, seen = RecurrentModel(start.value), 0
            for batch in batches:
                texts = _unit_arrays(batch.column(0))
                seen += sum(map(len, texts))
                model.documents(texts, learn=True)
            weighed = np.append(model.flat.astype(float) * seen, seen)
            yield pa.RecordBatch.from_arrays([pa.array([weighed.tobytes()], pa.binary())], ["values"])

        part = spelled.where(F.pmod(F.xxhash64("id"), F.lit(ROUNDS)) == turn).select("units")
        total = summed(part.mapInArrow(run, "values binary"), _LENGTH + 1)
        if total[-1]:
            flat = (total[:-1] / total[-1]).astype(np.float32)
    return flat


def _score(spelled: DataFrame, flat: np.ndarray) -> DataFrame:
    """Every document's ``model_log``, beside what is known of it already."""
    parameters = spelled.sparkSession.sparkContext.broadcast(flat)
    known = spelled.drop("others", "units")
    names = known.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = RecurrentModel(parameters.value)
        for batch in batches:
            scores = model.documents(_unit_arrays(batch.column("units"))) / math.log(10)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(scores)], [*names, "model_log"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in known.dtypes)
    return spelled.select(*names, "units").mapInArrow(run, f"{kinds}, model_log double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under word frequencies and under the recurrent model."""
    return score_documents(table(spark, tables_dir, "documents"))
