"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a word in both directions and gives every
byte a probability for each language. A document's probabilities are the means
over all its bytes. Words are read on their own, so a task runs each distinct
word once and pools it wherever it stands.

It is trained where the job is planned, by backpropagation through time on a
bounded sample of labelled documents, and sent to the tasks as a few kilobytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.chunks import MAX_CHUNKS, ChunkIndex, slices
from quarry.sources.tables import read_table

UNKNOWN = "und"
HIDDEN = 12
#: Longer words are read in stretches of so many bytes.
STRETCH = 24
#: Labelled documents of each language that the network learns from, and words drawn from each.
SAMPLE_DOCUMENTS, SAMPLE_WORDS = 400, 80
STEPS, BATCH, LEARNING_RATE = 1500, 256, 0.01
#: Words that the network reads at a time.
BLOCK = 2048


class Direction(NamedTuple):
    """Weights of the update gate, the reset gate and the candidate, stacked in that order."""
    inputs: np.ndarray  # (3 * HIDDEN, 256)
    state: np.ndarray  # (3 * HIDDEN, HIDDEN)


class Network(NamedTuple):
    languages: tuple[str, ...]
    forward: Direction
    backward: Direction
    output: np.ndarray  # (languages, 2 * HIDDEN + 1), the last column a bias


def _read(weights: Direction, octets: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States (length, HIDDEN, words) after each byte of ``octets`` (length, words).

    ``keep`` collects what backpropagation needs of each step.
    """
    n = HIDDEN
    state = np.zeros((n, octets.shape[1]), np.float32)
    states = np.empty((len(octets), *state.shape), np.float32)
    for t, column in enumerate(octets):
        given = np.take(weights.inputs, column, axis=1)
        recurrent = weights.state @ state
        gates = np.tanh((given[:2 * n] + recurrent[:2 * n]) * 0.5) * 0.5 + 0.5
        candidate = np.tanh(given[2 * n:] + gates[n:] * recurrent[2 * n:])
        if keep is not None:
            keep.append((state, gates, candidate, recurrent[2 * n:]))
        state = candidate + gates[:n] * (state - candidate)
        states[t] = state
    return states


def _label(network: Network, octets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(language probabilities, features) of every byte: (length, languages or features, words)."""
    ahead, back = _read(network.forward, octets), _read(network.backward, octets[::-1])[::-1]
    features = np.concatenate([ahead, back, np.ones_like(ahead[:, :1])], axis=1)
    return _softmax(network.output @ features), features


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def _gradients(weights: Direction, octets: np.ndarray, kept: list, from_above: np.ndarray) -> Direction:
    """Backpropagation through time; ``from_above`` is the loss's gradient at each state."""
    n = HIDDEN
    onto_state, later = np.zeros_like(weights.state), np.zeros_like(from_above[0])
    onto_inputs = np.empty((len(octets), 3 * n, octets.shape[1]), np.float32)
    for t in range(len(octets) - 1, -1, -1):
        state, gates, candidate, recurrent = kept[t]
        update, reset = gates[:n], gates[n:]
        later = later + from_above[t]
        raw = later * (1 - update) * (1 - candidate ** 2)
        by_update = later * (state - candidate) * update * (1 - update)
        by_reset = raw * recurrent * reset * (1 - reset)
        onto_inputs[t] = np.concatenate([by_update, by_reset, raw])
        onto_recurrent = np.concatenate([by_update, by_reset, raw * reset])
        onto_state += onto_recurrent @ state.T
        later = later * update + weights.state.T @ onto_recurrent
    rows = onto_inputs.transpose(1, 0, 2).reshape(3 * n, -1)
    flat = octets.ravel()
    return Direction(np.stack([np.bincount(flat, row, 256) for row in rows]).astype(np.float32), onto_state)


def loss_and_gradients(network: Network, octets: np.ndarray,
                       truth: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over all bytes and its gradients, in the order of ``_parameters``."""
    kept: tuple[list, list] = ([], [])
    ahead = _read(network.forward, octets, kept[0])
    back = _read(network.backward, octets[::-1], kept[1])[::-1]
    features = np.concatenate([ahead, back, np.ones_like(ahead[:, :1])], axis=1)
    shares = _softmax(network.output @ features)
    words = np.arange(octets.shape[1])
    loss = float(-np.log(shares[:, truth, words] + 1e-9).mean())
    shares[:, truth, words] -= 1
    shares /= octets.size
    onto_output = np.einsum("tcb,tfb->cf", shares, features)
    onto_features = network.output.T @ shares
    first = _gradients(network.forward, octets, kept[0], onto_features[:, :HIDDEN])
    second = _gradients(network.backward, octets[::-1], kept[1], onto_features[::-1, HIDDEN:2 * HIDDEN])
    return loss, [*first, *second, onto_output]


def _parameters(network: Network) -> list[np.ndarray]:
    return [*network.forward, *network.backward, network.output]


def _stretches(word: str) -> list[bytes]:
    """A blank and the word's bytes, cut where it is long."""
    octets = b" " + word.encode("utf-8", "surrogatepass")
    return [octets[k:k + STRETCH] for k in range(0, len(octets), STRETCH)]


def train(texts: list[str], languages: list[str], seed: int = 1) -> Network:
    """A network fitted to ``texts`` and their languages with Adam."""
    names = tuple(sorted(set(languages)))
    by_length: dict[int, list[tuple[bytes, int]]] = {}
    for text, language in zip(texts, languages):
        for word in text.lower().split():
            for stretch in _stretches(word):
                by_length.setdefault(len(stretch), []).append((stretch, names.index(language)))
    draw = np.random.default_rng(seed)
    weights = lambda *shape: (draw.standard_normal(shape) / np.sqrt(HIDDEN)).astype(np.float32)
    network = Network(names, *(Direction(weights(3 * HIDDEN, 256), weights(3 * HIDDEN, HIDDEN))
                               for _ in range(2)), weights(len(names), 2 * HIDDEN + 1))
    groups = [(np.frombuffer(b"".join(w for w, _ in group), np.uint8).reshape(-1, length),
               np.array([name for _, name in group])) for length, group in sorted(by_length.items())]
    if not groups:
        return network
    share = np.array([words.size for words, _ in groups], float)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in _parameters(network)]
    for step in range(1, STEPS + 1):
        words, truth = groups[draw.choice(len(groups), p=share / share.sum())]
        chosen = draw.integers(0, len(words), BATCH)
        _, gradients = loss_and_gradients(network, words[chosen].T, truth[chosen])
        rate = LEARNING_RATE * (1 - step / (STEPS + 1))
        for weight, gradient, (mean, square) in zip(_parameters(network), gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return network


def label_words(network: Network, words: list[str]) -> np.ndarray:
    """(words, languages + 1): language probabilities summed over each word's bytes, and their number."""
    pieces = [(stretch, k) for k, word in enumerate(words) for stretch in _stretches(word)]
    pieces.sort(key=lambda piece: len(piece[0]))
    lengths = np.fromiter((len(stretch) for stretch, _ in pieces), np.int64, len(pieces))
    owners = np.fromiter((k for _, k in pieces), np.int64, len(pieces))
    sums = np.zeros((len(words), len(network.languages) + 1))
    for length in np.unique(lengths):
        start, end = np.searchsorted(lengths, [length, length + 1])
        for a in range(start, end, BLOCK):
            b = min(a + BLOCK, end)
            octets = np.frombuffer(b"".join(stretch for stretch, _ in pieces[a:b]), np.uint8).reshape(b - a, length)
            shares, _ = _label(network, octets.T)
            np.add.at(sums, owners[a:b], np.column_stack([shares.sum(axis=0).T, np.full(b - a, length)]))
    return sums


def identify(text: Column, network: Network | None) -> Column:
    """struct<lang_pred, score>: the likeliest language of a whole text and its mean
    probability over the text's bytes.

    A text that is null or has no letter gets UNKNOWN and a score of zero, as do
    all texts if there is no network. Of equally likely languages the first in
    the alphabet is taken.
    """
    if network is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, sums = ChunkIndex(), np.empty((0, len(network.languages) + 1))
        for texts in batches:
            names, scores = [], []
            for group in slices(texts):
                if len(index) > MAX_CHUNKS:
                    index, sums = ChunkIndex(), sums[:0]
                known = len(index)
                numbers, sizes = index.number(t.lower().split() for t in group)
                if fresh := index.since(known):
                    sums = np.concatenate([sums, label_words(network, fresh)])
                ends = np.cumsum(sizes)
                for text, start, end in zip(group, (ends - sizes).tolist(), ends.tolist()):
                    if not any(map(str.isalpha, text)):
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    total = sums[numbers[start:end]].sum(axis=0)
                    best = int(total[:-1].argmax())
                    names.append(network.languages[best])
                    scores.append(min(1.0, round(float(total[best] / total[-1]), 6)))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang_pred", "score"])

    return judge.asNondeterministic()(text)


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, and rows without one, that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def learn(docs: DataFrame) -> Network | None:
    """Train on up to SAMPLE_DOCUMENTS documents of each language; None if none has one.

    The sample is those with the smallest hashes of doc_id. The network reads words on
    their own, so SAMPLE_WORDS of them, drawn from all over the text, stand for a document.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out(F.col("doc_id")))
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    limit = F.coalesce(*(F.when(F.col("lang") == name, F.lit(1_500_000 * SAMPLE_DOCUMENTS // count + 1))
                         for name, count in counts.items()))
    words = F.transform(F.split("text", r"\s+"), lambda word, at: F.struct(F.xxhash64(word, at).alias("draw"), word.alias("word")))
    drawn = F.slice(F.array_sort(words), 1, SAMPLE_WORDS)["word"]
    sample = sorted(labelled.where(draw < limit).select(
        "lang", draw.alias("draw"), "doc_id", F.array_join(drawn, " ").alias("text")).collect())
    chosen = [row for name in counts for row in [r for r in sample if r["lang"] == name][:SAMPLE_DOCUMENTS]]
    return train([row["text"] for row in chosen], [row["lang"] for row in chosen])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", identify(F.col("text"), learn(docs)).alias("found")).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "found.lang_pred", "found.score")
