"""A gated recurrent language model that scores whole documents.

Word counts come from all training documents.  The most frequent words are
dealt to classes, so predicting a word means predicting its class and then the
word within it; all other words share one class, in which a word's chance
follows from its count.  Tasks train on the whole training documents by
truncated backpropagation, window after window with the state carried over,
starting from the same weights, and their weights are averaged.  A document is scored in windows whose state carries over, so its
likelihood is that of the complete text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.columns import stored, whole_text
from ticklake.llm.shingles import text_slices, word_hashes

#: Classes of frequent words and words in each; END and RARE are classes of their own.
CLASSES = 32
CLASS_WORDS = 32
FREQUENT = CLASSES * CLASS_WORDS
END, RARE = FREQUENT, FREQUENT + 1
#: So many word counts are held by every task; the counts of other words are joined.
LISTED = 200_000
HIDDEN = 16
WINDOW = 32
BATCH = 64
LEARNING_RATE = 0.01
#: Texts scored together, and models averaged together.
AT_ONCE = 2048
FAN_IN = 64
END_HASH = np.uint64(1)
SCORED = "doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>"
Weights = dict[str, np.ndarray]


@dataclass
class Counts:
    """What the training corpus says about words: the listed ones by hash, and totals over all."""

    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    def __post_init__(self) -> None:
        ranked = np.argsort(-self.counts, kind="stable")
        ranked = ranked[self.hashes[ranked] != END_HASH][:FREQUENT]
        self.ids = np.full(len(self.hashes), RARE)
        self.ids[ranked] = np.arange(len(ranked))
        self.ids[self.hashes == END_HASH] = END
        self.by_id = np.zeros(RARE + 1)
        np.add.at(self.by_id, self.ids, self.counts)
        self.by_id[RARE] = self.tokens - self.by_id[:RARE].sum()
        #: Added to a rare word's log10(count + 1) to give its chance among the rare words.
        self.rare_base = -np.log10(self.by_id[RARE] + self.distinct - (self.by_id[:RARE] > 0).sum() + 1)
        self.all_base = -np.log10(self.tokens + self.distinct + 1)

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Model id and count of each word; the count is -1 where the word is not listed."""
        if not len(self.hashes):
            return np.full(len(words), RARE), np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        listed = self.hashes[at] == words
        return np.where(listed, self.ids[at], RARE), np.where(listed, self.counts[at], -1)


def texts_of_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """Word hashes of each text, followed by the end mark."""
    for _, data, offsets in text_slices(texts):
        words, bounds = word_hashes(data, offsets)
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield np.append(words[start:end], END_HASH)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, end marks included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(np.concatenate([*texts_of_words(batch["text"])]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": n.astype(np.int64)})

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def first_weights(counts: Counts) -> Weights:
    """Small random weights, with biases that reproduce the word frequencies."""
    rng = np.random.default_rng(5)

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    seen = np.log(counts.by_id + 1).astype(np.float32)
    classes = np.append(np.log(np.exp(seen[:FREQUENT]).reshape(CLASSES, -1).sum(axis=1)), seen[FREQUENT:])
    return {
        "input": draw(RARE + 1, 3 * HIDDEN),
        "state": draw(HIDDEN, 3 * HIDDEN),
        "classes": draw(HIDDEN, CLASSES + 2),
        "class_bias": classes.astype(np.float32),
        "words": draw(CLASSES, CLASS_WORDS, HIDDEN),
        "word_bias": seen[:FREQUENT].reshape(CLASSES, CLASS_WORDS),
    }


def class_of(ids: np.ndarray) -> np.ndarray:
    return np.where(ids < FREQUENT, ids // CLASS_WORDS, ids - FREQUENT + CLASSES)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def step(w: Weights, ids: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
    """The next state after reading one token of each text, and what its gradient needs."""
    x, s = w["input"][ids], state @ w["state"]
    gates = _sigmoid(x[:, : 2 * HIDDEN] + s[:, : 2 * HIDDEN])
    keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(x[:, 2 * HIDDEN :] + reset * s[:, 2 * HIDDEN :])
    return new + keep * (state - new), (ids, state, keep, reset, new, s[:, 2 * HIDDEN :])


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


def by_class(classes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The places of frequent words in order of their class, and which of them belong to each class."""
    order = np.argsort(classes.astype(np.int8), kind="stable")
    ends = np.cumsum(np.bincount(classes, minlength=CLASSES)[:CLASSES]).tolist()
    parts = [(number, slice(a, b)) for number, (a, b) in enumerate(zip([0, *ends], ends)) if b > a]
    return order[: ends[-1]], parts


def word_scores(w: Weights, states: np.ndarray, classes: np.ndarray, parts: list[tuple[int, slice]]) -> np.ndarray:
    """Log chances of all words of each state's class; states are in order of class."""
    scores = np.empty((len(states), CLASS_WORDS), states.dtype)
    for number, part in parts:
        np.matmul(states[part], w["words"][number].T, out=scores[part])
    return _log_softmax(scores + w["word_bias"][classes])


def log_chances(w: Weights, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The natural log of each target's chance after its state, for a rare word that of the rare class."""
    classes = class_of(targets)
    found = _log_softmax(states @ w["classes"] + w["class_bias"])[np.arange(len(targets)), classes]
    order, parts = by_class(classes)
    inside = word_scores(w, states[order], classes[order], parts)
    found[order] += inside[np.arange(len(order)), targets[order] % CLASS_WORDS]
    return found


def gradients(w: Weights, ids: np.ndarray, state: np.ndarray | None = None, real: np.ndarray | None = None) -> Weights:
    """Gradients of the mean loss over windows of tokens (texts by tokens), back to each window's beginning.

    ``state`` is the one that each window begins with, zero if not given; it is
    replaced by the one that the next window begins with.  ``real`` tells which
    tokens after the first are part of the text.
    """
    state = np.zeros((len(ids), HIDDEN), np.float32) if state is None else state
    real = np.ones((len(ids), ids.shape[1] - 1), bool) if real is None else real
    now, states, kept = state, [], []
    for column in ids[:, :-1].T:
        now, needed = step(w, column, now)
        states.append(now)
        kept.append(needed)
    h, targets = np.stack(states)[real.T], ids[:, 1:].T[real.T]
    grads = {name: np.zeros_like(values) for name, values in w.items()}
    classes = class_of(targets)
    off = np.exp(_log_softmax(h @ w["classes"] + w["class_bias"]))
    off[np.arange(len(targets)), classes] -= 1
    grads["classes"], grads["class_bias"] = h.T @ off, off.sum(axis=0)
    back = off @ w["classes"].T
    order, parts = by_class(classes)
    of_class = h[order]
    off = np.exp(word_scores(w, of_class, classes[order], parts))
    off[np.arange(len(order)), targets[order] % CLASS_WORDS] -= 1
    inside = np.empty_like(of_class)
    for number, part in parts:
        grads["words"][number], grads["word_bias"][number] = off[part].T @ of_class[part], off[part].sum(axis=0)
        np.matmul(off[part], w["words"][number], out=inside[part])
    back[order] += inside
    outs = np.zeros((len(kept), *now.shape), back.dtype)
    outs[real.T] = back
    before, keep, reset, new, s = map(np.stack, zip(*(needed[1:] for needed in kept)))
    to_new, to_keep = (1 - keep) * (1 - new**2), (before - new) * keep * (1 - keep)
    # Side by side, what the new state's gradient is multiplied by for the reset gate and for the state before.
    to_others = np.stack((s * reset * (1 - reset), reset), axis=2)
    # Gradients of what the gates and the new state get from the token, and from the state before.
    d_state = np.empty((len(kept), len(ids), 3, HIDDEN), now.dtype)
    d_new = np.empty((len(kept), len(ids), HIDDEN), now.dtype)
    later, back_to_state = np.zeros_like(now), w["state"].T
    for at in range(len(kept) - 1, -1, -1):
        d = outs[at] + later
        np.multiply(d, to_new[at], out=d_new[at])
        np.multiply(d, to_keep[at], out=d_state[at, :, 0])
        np.multiply(d_new[at][:, None], to_others[at], out=d_state[at, :, 1:])
        later = d * keep[at] + d_state[at].reshape(-1, 3 * HIDDEN) @ back_to_state
    d_input = d_state.copy()
    d_input[:, :, 2] = d_new
    grads["state"] = before.reshape(-1, HIDDEN).T @ d_state.reshape(-1, 3 * HIDDEN)
    read = ids[:, :-1].T.ravel()
    order = np.argsort(read, kind="stable")
    words, starts = np.unique(read[order], return_index=True)
    grads["input"][words] = np.add.reduceat(d_input.reshape(-1, 3 * HIDDEN)[order], starts)
    state[:] = now
    return {name: values / len(targets) for name, values in grads.items()}


class Trainer:
    """Adam steps on batches of windows."""

    def __init__(self, weights: Weights) -> None:
        self.weights = {name: values.copy() for name, values in weights.items()}
        self.mean = {name: np.zeros_like(values) for name, values in weights.items()}
        self.square = {name: np.zeros_like(values) for name, values in weights.items()}
        self.steps = self.tokens = 0

    def learn(self, ids: np.ndarray, state: np.ndarray, real: np.ndarray) -> None:
        """One step, shorter where the batch has few tokens, so that a long text left over doesn't outweigh the others."""
        self.steps += 1
        tokens = int(real.sum())
        self.tokens += tokens
        rate = LEARNING_RATE * tokens / (BATCH * WINDOW)
        for name, grad in gradients(self.weights, ids, state, real).items():
            self.mean[name] += 0.1 * (grad - self.mean[name])
            self.square[name] += 0.01 * (grad**2 - self.square[name])
            mean, square = self.mean[name] / (1 - 0.9**self.steps), self.square[name] / (1 - 0.99**self.steps)
            self.weights[name] -= rate * mean / (np.sqrt(square) + 1e-8)

    def read(self, texts: Iterator[np.ndarray]) -> None:
        """Learn every token of texts given as model ids, end marks included.

        Texts are read side by side; where one ends, the next begins.
        """
        left: list[np.ndarray] = []
        state = np.zeros((0, HIDDEN), np.float32)
        while True:
            # The end mark before a text stands for its beginning.
            new = [np.append(END, ids) for ids in islice(texts, BATCH - len(left))]
            left += new
            if not left:
                return
            state = np.concatenate([state, np.zeros((len(new), HIDDEN), np.float32)])
            sizes = np.array([len(ids) - 1 for ids in left])
            width = min(WINDOW, int(sizes.max()))
            window = np.full((len(left), width + 1), END)
            for row, ids in zip(window, left):
                row[: len(ids)] = ids[: width + 1]
            self.learn(window, state, np.arange(width) < sizes[:, None])
            left, state = [ids[width:] for ids in left if len(ids) > width + 1], state[sizes > width]


def _pack(weights: Weights) -> bytes:
    return b"".join(values.astype("<f4").tobytes() for values in weights.values())


def _unpack(packed: np.ndarray, like: Weights) -> Weights:
    cuts = np.cumsum([values.size for values in like.values()])[:-1]
    return {name: part.reshape(like[name].shape) for name, part in zip(like, np.split(packed, cuts))}


def train(docs: DataFrame, counts: Counts) -> Weights:
    """Weights learned from all words of every training text.

    Models of single tasks are averaged in groups until few are left, by the
    number of tokens each has read.
    """
    start = first_weights(counts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(start)
        trainer.read(counts.look_up(words)[0] for batch in batches for words in texts_of_words(batch["text"]))
        yield pa.RecordBatch.from_pydict({"weights": [_pack(trainer.weights)], "tokens": [trainer.tokens]})

    def average(models: pa.Table) -> pa.Table:
        tokens = models["tokens"].to_numpy()
        total = sum(np.frombuffer(m.as_py(), "<f4") * float(n) for m, n in zip(models["weights"], tokens))
        mean = (total / max(1, tokens.sum())).astype("<f4")
        return pa.table({"weights": [mean.tobytes()], "tokens": [int(tokens.sum())]})

    schema = "weights binary, tokens long"
    models = stored(docs.select("text").mapInArrow(learn, schema).where("tokens > 0"))
    while models.count() > FAN_IN:
        number = F.monotonically_increasing_id()
        groups = models.rdd.getNumPartitions() // FAN_IN + 1
        grouped = models.withColumn("part", F.pmod(F.xxhash64(number), F.lit(groups)))
        models = stored(grouped.groupBy("part").applyInArrow(lambda part: average(part.drop(["part"])), schema))
    last = models.toArrow()
    return _unpack(np.frombuffer(average(last)["weights"][0].as_py(), "<f4"), start) if last.num_rows else start


def score_texts(w: Weights, texts: list[np.ndarray]) -> np.ndarray:
    """The log10 likelihood of each text given as model ids, its end mark included."""
    order = np.argsort([-len(ids) for ids in texts], kind="stable")
    lengths = np.array([len(texts[i]) for i in order])
    total, state = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN), np.float32)
    last = np.full(len(texts), END)
    for begin in range(0, int(lengths.max(initial=0)), WINDOW):
        rows = int((lengths > begin).sum())
        ids = np.full((rows, WINDOW + 1), END)
        ids[:, 0] = last[:rows]
        for row in range(rows):
            part = texts[order[row]][begin : begin + WINDOW]
            ids[row, 1 : len(part) + 1] = part
        states = np.zeros((WINDOW, rows, HIDDEN), np.float32)
        for at in range(min(WINDOW, int(lengths[0]) - begin)):
            state[:rows], _ = step(w, ids[:, at], state[:rows])
            states[at] = state[:rows]
        real = np.arange(begin, begin + WINDOW)[:, None] < lengths[:rows]
        found = log_chances(w, states[real], ids[:, 1:].T[real])
        total[:rows] += np.bincount(np.nonzero(real)[1], found, minlength=rows)
        last[:rows] = ids[:, -1]
    scores = np.zeros(len(texts))
    scores[order] = total / np.log(10)
    return scores


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 likelihoods of whole texts under word counts (base_score) and under the recurrent model (score).

    The model learns from the documents that are not held out: those whose
    CRC-32 of the id, as text, leaves another remainder than 2 when divided by
    7.  Null counts as empty; an empty text is its end mark alone.  Repeated
    rows are counted and scored each.  Returns doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score and score.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    training = texts.where(~held_out)
    word_counts = stored(count_words(training))
    size = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    top = word_counts.orderBy(F.col("n").desc(), "word").limit(LISTED).toArrow()
    hashes, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    by_hash = np.argsort(hashes)
    counts = Counts(hashes[by_hash], n[by_hash], size["tokens"], size["distinct"])
    model = docs.sparkSession.sparkContext.broadcast((counts, train(training, counts)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, weights = model.value
        for batch in batches:
            for start in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(start, AT_ONCE)
                ids, rows = [], []
                for doc_id, words in zip(part["doc_id"].to_pylist(), texts_of_words(part["text"])):
                    found, seen = counts.look_up(words)
                    ids.append(found)
                    logs = np.log10(seen[seen > 0] + 1.0)
                    among_rare = np.log10(seen[(found == RARE) & (seen > 0)] + 1.0).sum()
                    among_rare += (found == RARE).sum() * counts.rare_base
                    base = logs.sum() + len(words) * counts.all_base
                    rows.append((doc_id, len(words), len(logs), base, among_rare, words[seen < 0].view(np.int64)))
                names = [field.split()[0] for field in SCORED.split(", ")]
                columns = dict(zip(names, map(list, zip(*rows))))
                columns["score"] = np.array(columns["score"]) + score_texts(weights, ids)
                columns["doc_id"] = pa.array(columns["doc_id"], pa.int64())
                columns["rare"] = pa.array(columns["rare"], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(columns)

    scored = stored(texts.mapInArrow(score, SCORED).withColumn("row", F.monotonically_increasing_id()))
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(word_counts, "word")
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    )
    none = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", none)).alias("n_known"),
        F.lit(size["tokens"]).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_logs", none)).alias("base_score"),
        (F.col("score") + F.coalesce("rare_logs", none)).alias("score"),
    )
