"""Probability of texts under models of the corpus: single words, and causal self-attention on subwords.

Texts are read as words with A-Z lower-cased, and one end. The base score multiplies smoothed
word frequencies counted over all training documents. Frequencies of common words, at most
``COMMON_WORDS`` of them, travel to the tasks; all other words are looked up in a join.

The attention model reads each word as subword ids. A causal self-attention layer predicts the
next id from the ids before it in two levels: first its class, which is the id itself for
frequent ids and else a band of ids of like frequency, then the id within its band by a path
through a binary tree, whose every turn depends on the layer's output too. The layer is trained
in numpy on every token of the training documents: tasks train on their texts from common
weights, and the weights are averaged, those of a single id by how often a task met it.
To score a text, overlapping windows run over all of it; each window scores only its last
tokens, so every token is scored once, with at least the 16 ids before it in view.

A null text is empty: its only token is the end. Rows may repeat; each is scored.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.packing import Encoder
from marquee.llm.tables import saved

COMMON_WORDS = 200_000
CACHED_WORDS = 400_000
BLOCK_BYTES = 4_000_000
SINGLE_IDS = 80
SHARED = 16
END = SINGLE_IDS + SHARED
CLASSES = END + 1
START = CLASSES  # class of what is read before the first token, never predicted
WINDOW = 48
SCORED = 32
WIDTH = 16
ROUNDS = 2  # each on its share of the windows
BATCH = 64
CACHED_ROWS = 512  # whose odds of all classes stay in the processor's cache
MIN_STEPS = 100
ROW_RATE = 5  # of weights that belong to one id or node, against those of the layer


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def blocks_of(batch: pa.RecordBatch, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole texts of about ``size`` bytes together."""
    place = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def coded_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokens of all texts, each text closed by the empty word, and where every text starts."""
    text = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    closed = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise(text, "", " "))
    words = pc.ascii_split_whitespace(closed)
    return words.flatten().cast(pa.binary()).dictionary_encode(), words.offsets.to_numpy()[:-1]


def distinct_words(words: pa.Array) -> list[bytes]:
    return words.to_numpy(zero_copy_only=False).tolist()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (bytes) and its ``count`` over all texts; the empty word stands for the ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for big in batches:
            for batch in blocks_of(big, 8 * BLOCK_BYTES):
                words = coded_words(batch["text"])[0]
                seen = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(seen, pa.int64())], ["word", "count"])

    return docs.select("text").mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


class Ids:
    """Every subword id, then the end and the start of a text: its class, and its path through the tree of its class.

    Trees are Huffman trees of the ids' ``counts``. Path steps of id ``i`` begin at ``first[i]`` and are ``steps[i]``
    many; each names a node and a turn (1 or -1). ``odds`` are a node's log odds of turn 1 over the corpus.
    """

    def __init__(self, counts: np.ndarray):
        size, weight = len(counts), (counts + 1.0).tolist()
        self.end, self.start = size, size + 1
        self.kind = np.min_scalar_type(self.start)
        order = np.argsort(-counts, kind="stable")
        share = np.cumsum(counts[order][SINGLE_IDS:] + 1.0)
        self.classes = np.empty(size + 2, np.uint8)
        self.classes[order[:SINGLE_IDS]] = np.arange(len(order[:SINGLE_IDS]))
        if len(share):
            self.classes[order[SINGLE_IDS:]] = SINGLE_IDS + np.minimum(SHARED - 1, (share / share[-1] * SHARED).astype(int))
        self.classes[size:] = END, START
        parent, turn, odds = [-1] * (2 * size), [0] * (2 * size), []
        for band in range(SINGLE_IDS, END):
            heap = [(weight[i], i) for i in np.flatnonzero(self.classes == band).tolist()]
            heapq.heapify(heap)
            while len(heap) > 1:
                (low, a), (high, b) = heapq.heappop(heap), heapq.heappop(heap)
                node = size + len(odds)
                parent[a] = parent[b] = node
                turn[a], turn[b] = -1, 1
                odds.append(math.log(high / low))
                heapq.heappush(heap, (low + high, node))
        parent, turn, at, ids = np.array(parent), np.array(turn, np.float32), np.arange(size), np.arange(size)
        found = []
        while len(ids := ids[parent[at[ids]] >= 0]):
            found.append((ids, parent[at[ids]] - size, turn[at[ids]]))
            at[ids] = parent[at[ids]]
        owner, nodes, turns = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int),) * 3
        order = np.argsort(owner, kind="stable")
        self.nodes, self.turns, self.odds = nodes[order].astype(self.kind), turns[order].astype(np.float32), np.array(odds, np.float32)
        self.steps = np.bincount(owner, minlength=size + 2)
        self.first = np.cumsum(self.steps) - self.steps


class Subwords:
    """Subword ids of words."""

    def __init__(self, tokenizer: str, kind: np.dtype):
        self.encode, self.kind = Encoder(tokenizer), kind
        self.seen: dict[bytes, bytes] = {}
        fast = self.encode.fast
        self.opens = np.zeros(fast.n_vocab, bool)
        self.opens[[fast.encode_single_token(t) for t in fast.token_byte_values() if t.startswith(b" ")]] = True

    def _add(self, words: list[bytes]) -> None:
        """Read new words in one go; a space stands before each word and nowhere else, so it shows where the ids of a word begin."""
        joined = []
        for word in words:
            text = word.decode("utf-8", "replace")
            if text and text == text.strip():
                joined.append((word, text))
            else:  # other white space at an edge would run together with the next word's space
                self.seen[word] = np.array(self.encode(" " + text) if word else [], self.kind).tobytes()
        if joined:
            ids = np.array(self.encode(" " + " ".join(text for _, text in joined)), self.kind)
            flat, starts = ids.tobytes(), (np.flatnonzero(self.opens[ids]) * self.kind.itemsize).tolist()
            self.seen.update((word, flat[a:b]) for (word, _), a, b in zip(joined, starts, [*starts[1:], len(flat)], strict=True))

    def spread(self, words: pa.DictionaryArray, starts: np.ndarray) -> list[np.ndarray]:
        """Ids of every text, each distinct word read once."""
        distinct, codes = distinct_words(words.dictionary), words.indices.to_numpy()
        new = [w for w in distinct if w not in self.seen]
        if len(self.seen) + len(new) > CACHED_WORDS:
            self.seen.clear()
            new = distinct
        self._add(new)
        found = [self.seen[w] for w in distinct]
        flat = np.frombuffer(b"".join(found), self.kind)
        length = np.array([len(f) for f in found]) // self.kind.itemsize
        first, each = np.cumsum(length) - length, length[codes]
        ends = np.cumsum(each)
        return np.split(flat[np.repeat(first[codes] - ends + each, each) + np.arange(ends[-1])], ends[starts[1:] - 1])


def id_counts(counts: DataFrame, tokenizer: str, size: int) -> np.ndarray:
    """How often each subword id occurs, from the counts of the words; one number per id reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sums = Encoder(tokenizer), [0] * size
        for batch in batches:
            for word, n in zip(distinct_words(batch["word"]), batch["count"].to_pylist()):
                for i in encode(" " + word.decode("utf-8", "replace")) if word else ():
                    sums[i] += n
        sums = np.array(sums)
        ids = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(sums[ids])], ["id", "n"])

    out = np.zeros(size, np.int64)
    for row in counts.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        out[row.id] = row.n
    return out


def summed(at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in ``at``, and for each the sum of its ``rows``."""
    if not len(at):
        return at, rows
    order = np.argsort(at, kind="stable")
    at = at.take(order)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return at.take(first), np.add.reduceat(rows.take(order, axis=0), first)


class Attention:
    """One causal self-attention layer over the embeddings of ids, with its training step.

    An id's embedding is that of its class plus its ``own``, which starts at zero. ``nodes`` are the weights of the trees.
    Sums over all classes or all earlier places come from a further column of ones in a matrix product.
    """

    ROWS = ("own", "nodes")

    def __init__(self, ids: Ids, frequency: np.ndarray | None = None, weights: dict | None = None):
        rng = np.random.default_rng(0)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.ids = ids
        self.w = weights or {
            "embed": draw(CLASSES + 1, WIDTH), "place": draw(WINDOW, WIDTH) * np.float32(0.1), "query": draw(WIDTH, WIDTH), "key": draw(WIDTH, WIDTH),
            "value": draw(WIDTH, WIDTH), "out": draw(WIDTH, CLASSES) * np.float32(0.1), "bias": np.log(frequency / frequency.sum()).astype(np.float32),
            "own": np.zeros((len(ids.classes), WIDTH), np.float32), "nodes": np.zeros((len(ids.odds), WIDTH), np.float32),
        }
        self.seen = (np.arange(WINDOW)[None] <= np.arange(WINDOW - SCORED, WINDOW)[:, None]).astype(np.float32)
        self.dense = sorted(set(self.w) - set(self.ROWS))
        self.moments = {k: (np.zeros_like(self.w[k]), np.zeros_like(self.w[k])) for k in self.dense}
        self.squares = {k: np.zeros(len(self.w[k]), np.float32) for k in self.ROWS}
        self.steps = 0

    def _forward(self, x: np.ndarray) -> tuple:
        """Queries, keys, values, attention before it is shared out, what each query found and its share, and the output; all but ``att`` by row."""
        w, count = self.w, len(x)
        flat, last = x.reshape(-1, WIDTH), x[:, -SCORED:].reshape(-1, WIDTH)
        q = (last @ (w["query"] * np.float32(WIDTH**-0.5))).reshape(count, SCORED, WIDTH)
        k, v = (flat @ w["key"]).reshape(x.shape), np.ones((count, WINDOW, WIDTH + 1), x.dtype)
        v[:, :, :WIDTH] = (flat @ w["value"]).reshape(x.shape)
        att = q @ k.transpose(0, 2, 1)
        np.exp(np.minimum(att, 60, out=att), out=att)
        att *= self.seen
        mixed = (att @ v).reshape(-1, WIDTH + 1)
        share = 1 / mixed[:, WIDTH:]
        mixed = mixed[:, :WIDTH] * share
        return last, q, k, v, att, mixed, share, last + mixed

    def _classes(self, hidden: np.ndarray, goal: np.ndarray) -> tuple:
        """exp(logit) of every class, their sum, where the class of each ``goal`` stands among them, and its log probability."""
        odds = hidden @ self.w["out"]
        odds += self.w["bias"]
        if odds.max() > 80:
            odds -= odds.max(axis=1, keepdims=True)
        cell = np.arange(len(goal)) * CLASSES + np.minimum(self.ids.classes.take(goal), END)
        picked = odds.ravel().take(cell)
        np.exp(odds, out=odds)
        total = odds @ np.ones(CLASSES, odds.dtype)
        return odds, total, cell, picked - np.log(total)

    def _turns(self, hidden: np.ndarray, goal: np.ndarray) -> tuple:
        """Every step on the paths to ``goal``, first steps before second ones.

        Gives the places in ``goal`` that have a path, longest first; then for each step its place among these, its node, its turn,
        the rows of ``hidden`` and of the node's weights, and exp(-log odds) of that turn.
        """
        ids, n = self.ids, self.ids.steps.take(goal)
        deep = np.flatnonzero(n)
        deep = deep.take(np.argsort(-n.take(deep), kind="stable"))
        n = n.take(deep)
        depth, row = np.nonzero(np.arange(n.max(initial=0))[:, None] < n)
        at = ids.first.take(goal.take(deep)).take(row) + depth
        node, turn = ids.nodes.take(at), ids.turns.take(at)
        seen, weights = hidden.take(deep, axis=0).take(row, axis=0), self.w["nodes"].take(node, axis=0)
        odds = np.einsum("ij,ij->i", seen, weights) + ids.odds.take(node)
        return deep, row, node, turn, seen, weights, np.exp(np.minimum(-turn * odds, 60))

    def log10(self, windows: np.ndarray, targets: np.ndarray, block: int = 64) -> np.ndarray:
        """log10 probability of each target (one row of ``SCORED`` per window); zero for targets after the end.

        Small blocks stay in the processor's cache.
        """
        out = np.empty(targets.shape, np.float32)
        embedded = self.w["embed"][self.ids.classes] + self.w["own"]
        for at in range(0, len(windows), block):
            own = slice(at, at + block)
            x, goal = embedded.take(windows[own], axis=0), targets[own].ravel()
            x += self.w["place"]
            hidden = self._forward(x)[-1]
            found = self._classes(hidden, goal)[-1]
            deep, row, *_, against = self._turns(hidden, goal)
            found[deep] -= np.bincount(row, np.log(1 + against), len(deep))
            out[own] = np.where(goal != self.ids.start, found / np.float32(np.log(10)), 0).reshape(-1, SCORED)
        return out

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> tuple[float, dict, dict]:
        """Mean loss over the targets up to the end, its gradients, and for ``ROWS`` the rows met and a gradient for each."""
        w, ids, met, goal = self.w, self.ids, windows.ravel(), targets.ravel()
        x = w["own"].take(windows, axis=0)
        x += w["embed"].take(ids.classes.take(windows), axis=0)
        x += w["place"]
        last, q, k, v, att, mixed, share, hidden = self._forward(x)
        deep, row, node, turn, seen, weights, against = self._turns(hidden, goal)
        real = goal != ids.start
        count = np.float32(np.count_nonzero(real))
        loss, dh, dout, dbias = np.log(1 + against).sum(), np.empty_like(hidden), np.zeros_like(w["out"]), np.zeros_like(w["bias"])
        for at in range(0, len(goal), CACHED_ROWS):
            own = slice(at, at + CACHED_ROWS)
            p, total, cell, found = self._classes(hidden[own], goal[own])
            loss -= found[real[own]].sum()
            p.ravel()[cell] -= total
            scale = (real[own] / (total * count)).astype(x.dtype)
            np.multiply(p @ w["out"].T, scale[:, None], out=dh[own])
            dout += (hidden[own] * scale[:, None]).T @ p
            dbias += scale @ p
        dodds = (-turn * against / (1 + against) / count)[:, None]
        weights *= dodds
        seen *= dodds
        paths, at = np.zeros((len(deep), WIDTH), x.dtype), 0
        for n in np.diff(np.append(np.flatnonzero(row == 0), len(row))).tolist():
            paths[:n] += weights[at : at + n]
            at += n
        dh[deep] += paths
        dmixed = np.empty((len(last), WIDTH + 1), x.dtype)
        np.multiply(dh, share, out=dmixed[:, :WIDTH])
        dmixed[:, WIDTH] = -np.einsum("ij,ij->i", dmixed[:, :WIDTH], mixed)
        dmixed = dmixed.reshape(-1, SCORED, WIDTH + 1)
        datt = dmixed @ v.transpose(0, 2, 1)
        datt *= att
        dq = (datt @ k).reshape(-1, WIDTH) * np.float32(WIDTH**-0.5)
        dk, dv = ((a.transpose(0, 2, 1) @ b).reshape(-1, WIDTH) for a, b in ((datt, q), (att, dmixed[:, :, :WIDTH])))
        dx = dk @ w["key"].T
        dx += dv @ w["value"].T
        dh += dq @ w["query"].T
        dx.reshape(x.shape)[:, -SCORED:] += dh.reshape(-1, SCORED, WIDTH)
        flat, own = x.reshape(-1, WIDTH), summed(met, dx)
        one_hot = (np.arange(CLASSES + 1)[:, None] == ids.classes.take(own[0])).astype(x.dtype)
        return float(loss / count), {
            "embed": one_hot @ own[1], "place": dx.reshape(x.shape).sum(axis=0), "query": last.T @ dq, "key": flat.T @ dk,
            "value": flat.T @ dv, "out": dout, "bias": dbias,
        }, {"own": own, "nodes": summed(node, seen)}

    def train(self, windows: np.ndarray, targets: np.ndarray, rate: float = 0.01) -> None:
        _, grads, rows = self.gradients(windows, targets)
        self.steps += 1
        for name, g in grads.items():
            m, s = self.moments[name]
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            step = (m / (1 - 0.9**self.steps)) / (np.sqrt(s / (1 - 0.99**self.steps)) + 1e-8)
            self.w[name] = (self.w[name] - rate * step).astype(np.float32)
        for name, (at, g) in rows.items():
            squares = self.squares[name].take(at) + np.einsum("ij,ij->i", g, g) / np.float32(WIDTH)
            self.squares[name][at] = squares
            g *= (np.float32(ROW_RATE * rate) / (np.sqrt(squares) + np.float32(1e-8)))[:, None]
            self.w[name][at] -= g

    def uses(self, read: np.ndarray, predicted: np.ndarray) -> dict[str, np.ndarray]:
        """How often each of ``ROWS`` is met when ids are ``read`` and ``predicted`` so many times."""
        ids = self.ids
        return {"own": read, "nodes": np.bincount(ids.nodes, np.repeat(predicted, ids.steps), len(ids.odds))}

    def table(self) -> tuple[np.ndarray, int]:
        """All weights as rows of ``WIDTH`` numbers, and how many of the rows belong to the layer as a whole."""
        flat = np.concatenate([self.w[k].ravel() for k in self.dense])
        flat = np.pad(flat, (0, -len(flat) % WIDTH)).reshape(-1, WIDTH)
        return np.concatenate([flat, *(self.w[k] for k in self.ROWS)]), len(flat)

    def with_table(self, table: np.ndarray) -> Attention:
        """The layer with the weights of such a table."""
        flat, at, new = table.astype(np.float32).ravel(), 0, {}
        for name in self.dense:
            new[name] = flat[at : at + self.w[name].size].reshape(self.w[name].shape)
            at += self.w[name].size
        at += -at % WIDTH
        for name in self.ROWS:
            new[name] = flat[at : at + self.w[name].size].reshape(self.w[name].shape).copy()
            at += self.w[name].size
        return Attention(self.ids, weights=new)


def line_of(ids: np.ndarray, end: int) -> np.ndarray:
    """A text's ids and its end, after starts enough for the first window and before starts that fill the last."""
    count = -(-(len(ids) + 1) // SCORED)
    line = np.full(WINDOW - SCORED + 1 + count * SCORED, end + 1, ids.dtype)
    line[WINDOW - SCORED + 1 :][: len(ids)] = ids
    line[WINDOW - SCORED + 1 + len(ids)] = end
    return line


def windows_of(ids: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over a text's ids and its end; the targets after the end are starts."""
    spans = np.lib.stride_tricks.sliding_window_view(line_of(ids, end), WINDOW + 1)[::SCORED]
    return spans[:, :-1], spans[:, -SCORED:]


def window_starts(sizes: np.ndarray) -> np.ndarray:
    """Where each window begins in joined lines of these ``sizes``."""
    counts = (sizes - (WINDOW - SCORED + 1)) // SCORED
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(np.cumsum(sizes) - sizes, counts) + SCORED * nth


def train_attention(docs: DataFrame, tokenizer: str, ids: Ids, frequency: np.ndarray) -> Attention:
    """Fit the layer on all windows of all texts of ``docs``, each read once."""
    context = docs.sparkSession.sparkContext
    end, kind = ids.end, ids.kind

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(tokenizer, kind)
        for big in batches:
            for batch in blocks_of(big):
                lines = [line_of(own, end).tobytes() for own in subwords.spread(*coded_words(batch["text"]))]
                yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary())], ["line"])

    lines = saved(docs.select("text").mapInArrow(read, "line binary"), "lines")
    model = Attention(ids, frequency)
    columns = [f"w{i}" for i in range(WIDTH)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in batch["line"].to_pylist()]
        if not rows:
            return
        ids, table, nth = shared.value
        sizes = np.array([len(r) for r in rows]) // kind.itemsize
        data = np.frombuffer(b"".join(rows), kind)
        del rows
        rng = np.random.default_rng(len(data))
        firsts = window_starts(sizes)
        own, read, predicted = Attention(ids, np.ones(CLASSES)).with_table(table), *np.zeros((2, len(ids.classes)))
        order = rng.permutation(firsts)[nth::ROUNDS] if len(firsts) >= ROUNDS else firsts
        steps = max(MIN_STEPS, -(-len(order) // BATCH))
        for step in range(steps):
            some = order.take(np.arange(step * BATCH, (step + 1) * BATCH), mode="wrap")
            some = data[some[:, None] + np.arange(WINDOW + 1)]
            own.train(some[:, :-1], some[:, -SCORED:], 0.01 * (1 - step / steps) + 0.001)
            np.add.at(read, some[:, :-1].ravel(), 1)
            np.add.at(predicted, some[:, -SCORED:].ravel(), 1)
        table, whole = own.table()
        uses = own.uses(read, predicted)
        uses = np.concatenate([np.full(whole, len(firsts)), *(uses[k] for k in own.ROWS)])
        met = np.flatnonzero(uses)
        cols = [pa.array(met), pa.array(uses[met]), *(pa.array(c) for c in table[met].T.copy())]
        yield pa.RecordBatch.from_arrays(cols, ["place", "n", *columns])

    for nth in range(ROUNDS):
        table = model.table()[0]
        shared = context.broadcast((ids, table, nth))
        learned = lines.mapInArrow(learn, "place long, n double, " + ", ".join(f"{c} float" for c in columns))
        means = learned.groupBy("place").agg(*((F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in columns)).toArrow()
        new = table.copy()
        new[means["place"].to_numpy()] = np.stack([means[c].to_numpy() for c in columns], axis=1)
        model = model.with_table(new)
    return model


def _common(counts: DataFrame, most: int = COMMON_WORDS) -> dict[bytes, float]:
    """log10(count + 1) of the most frequent words, at most ``most``; words of equal count go together."""
    bins = counts.groupBy(F.least("count", F.lit(100_000)).alias("c")).count().collect()
    least, total = 100_001, 0
    for c, n in sorted(bins, reverse=True):
        total += n
        if total > most:
            break
        least = c
    found = counts.where(F.col("count") >= least).toArrow()
    return dict(zip(found["word"].to_pylist(), np.log10(found["count"].to_numpy() + 1.0).tolist()))


def score_texts(docs: DataFrame, training: DataFrame, tokenizer: str) -> DataFrame:
    """Replace ``text`` in ``docs`` by its scores under models of ``training`` (``doc_id``, ``text``).

    Adds ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` (log10 probabilities).
    """
    spark = docs.sparkSession
    counts = saved(word_counts(training), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    ends = counts.where(F.col("word") == F.lit(b"")).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    seen = id_counts(counts, tokenizer, Encoder(tokenizer).fast.n_vocab)
    ids = Ids(seen)
    frequency = np.append(np.bincount(ids.classes[: ids.end], seen, minlength=END), ends) + 1.0
    model = train_attention(training, tokenizer, ids, frequency)
    shared = spark.sparkContext.broadcast((ids, model.w, _common(counts)))
    others = [c for c in docs.columns if c != "text"]
    added = [F.lit(0).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_common"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("score")]
    schema = docs.select(*others, *added, F.array(F.lit(b"")).alias("rare")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, weights, common = shared.value
        read, layer, get = Subwords(tokenizer, ids.kind), Attention(ids, weights=weights), common.get
        for big in batches:
            for batch in blocks_of(big):
                words, starts = coded_words(batch["text"])
                codes = words.indices.to_numpy()
                spans, goals = zip(*(windows_of(own, ids.end) for own in read.spread(words, starts)))
                firsts = np.cumsum([0, *map(len, spans)])[:-1]
                each = layer.log10(np.concatenate(spans), np.concatenate(goals))
                score = np.add.reduceat(each.sum(axis=1, dtype=float), firsts)
                value = np.array([get(w, np.nan) for w in distinct_words(words.dictionary)])[codes]
                rare = np.isnan(value)
                rare_starts = np.append(0, np.cumsum(rare))[np.append(starts, len(codes))]
                n_tokens, n_rare = np.diff(np.append(starts, len(codes))), np.diff(rare_starts)
                cols = [pa.array(c, k) for c, k in (
                    (n_tokens, pa.int64()), (n_tokens - n_rare, pa.int64()),
                    (np.add.reduceat(np.where(rare, 0, value), starts), pa.float64()), (score, pa.float64()),
                )]
                cols.append(pa.ListArray.from_arrays(pa.array(rare_starts, pa.int32()), words.dictionary.take(pa.array(codes[rare]))))
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), *cols], schema.names)

    rows = docs.mapInArrow(run, schema).withColumn("row_id", F.monotonically_increasing_id())
    rows = saved(rows, "scored")
    looked_up = rows.select("row_id", F.explode("rare").alias("word")).join(counts, "word")
    rare = looked_up.groupBy("row_id").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("rare_sum"))
    out = rows.drop("rare").join(rare, "row_id", "left")
    base = F.col("sum") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * math.log10(total + distinct + 1)
    known = F.col("n_common") + F.coalesce("n_rare", F.lit(0))
    return out.select(*others, "n_tokens", known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
