"""Language of a text from its bytes, by a small bidirectional gated recurrent network.

The network reads UTF-8 bytes in both directions and gives every byte position
a probability per language; a document's probabilities are the mean over its
positions.  Texts are cut into windows of fixed length, all of which are read.
Training is backpropagation through time in numpy, on windows from a bounded
sample of labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
WINDOW = 64
UNITS = 8
#: Gates are straight lines of this slope, cut at 0 and 1, and candidates x / (1 + |x|): far cheaper than exponentials.
SLOPE = np.float32(0.25)
#: Bounds of what is held at once: windows, and numbers in their table of probabilities.
WINDOWS_AT_ONCE = 2048
PROBABILITIES_AT_ONCE = 1 << 24
#: Bounds of the training sample: documents per language and in all languages together, windows per document.
SAMPLE_PER_LANGUAGE = 500
SAMPLE_DOCUMENTS = 40000
WINDOWS_PER_DOCUMENT = 8
STEPS = 250
BATCH = 512
LEARNING_RATE = 0.01
LETTER = r"\p{L}"


@dataclass
class Network:
    """Weights: input by byte, recurrent and candidate bias for both directions, then the output layer."""

    languages: list[str]
    byte: np.ndarray  # 2, 256, 3 units: update, reset, candidate
    state: np.ndarray  # 2, units, 3 units
    bias: np.ndarray  # 2, 3 units
    out: np.ndarray  # 2 units, languages
    out_bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], units: int, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
        zero = lambda *shape: np.zeros(shape, np.float32)
        n = len(languages)
        return cls(languages, draw(0.3, 2, 256, 3 * units), draw(0.3, 2, units, 3 * units), zero(2, 3 * units), draw(0.3, 2 * units, n), zero(n))

    def weights(self) -> list[np.ndarray]:
        return [self.byte, self.state, self.bias, self.out, self.out_bias]

    def run(self, columns: np.ndarray, side: int, trace: list | None = None) -> np.ndarray:
        """States (steps, windows, units) of one direction over bytes (steps, windows)."""
        units = self.state.shape[1]
        gates = slice(0, 2 * units)
        byte, state, bias = self.byte[side], self.state[side], self.bias[side]
        byte_gates = byte[:, gates] * SLOPE + (bias[gates] * SLOPE + np.float32(0.5))
        byte_own, state_gates, state_own = byte[:, 2 * units :].copy(), state[:, gates] * SLOPE, state[:, 2 * units :].copy()
        bias_own = bias[2 * units :]
        steps = range(len(columns)) if side == 0 else range(len(columns) - 1, -1, -1)
        states = np.empty((*columns.shape, units), np.float32)
        h = np.zeros((columns.shape[1], units), np.float32)
        for t in steps:
            gate = h @ state_gates
            gate += byte_gates.take(columns[t], axis=0)
            np.minimum(np.maximum(gate, 0, out=gate), 1, out=gate)
            update, reset = gate[:, :units], gate[:, units:]
            own = h @ state_own
            own += bias_own
            candidate = own * reset
            candidate += byte_own.take(columns[t], axis=0)
            size = np.abs(candidate)
            size += 1
            candidate /= size
            if trace is not None:
                trace.append((t, h, update, reset, candidate, own))
            kept = h - candidate
            kept *= update
            h = np.add(kept, candidate, out=states[t])
        return states

    def probabilities(self, columns: np.ndarray, states: list[np.ndarray] | None = None) -> np.ndarray:
        """Probability of each language at every position (steps, windows, languages)."""
        ahead, back = states or [self.run(columns, 0), self.run(columns, 1)]
        units = ahead.shape[2]
        scores = ahead @ self.out[:units]
        scores += back @ self.out[units:]
        scores += self.out_bias
        np.exp(scores, out=scores)
        scores /= (scores @ np.ones(scores.shape[2], np.float32))[:, :, None]
        return scores

    def gradients(self, columns: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy over all positions, by backpropagation through time."""
        units, traces = self.state.shape[1], ([], [])
        states = [self.run(columns, side, traces[side]) for side in (0, 1)]
        error = self.probabilities(columns, states)
        error[:, np.arange(columns.shape[1]), labels] -= 1
        error /= columns.size
        flat = error.reshape(-1, error.shape[2])
        grads = [np.zeros_like(w) for w in self.weights()]
        grads[3][:] = np.concatenate(states, axis=2).reshape(-1, 2 * units).T @ flat
        grads[4][:] = flat.sum(axis=0)
        for side in (0, 1):
            from_out = error @ self.out[side * units : (side + 1) * units].T
            later = np.zeros((columns.shape[1], units), np.float32)
            inputs = np.empty((*columns.shape, 3 * units), np.float32)
            for t, h, update, reset, candidate, own in reversed(traces[side]):
                later = later + from_out[t]
                d_candidate = later * (1 - update) * (1 - np.abs(candidate)) ** 2
                d_update = later * (h - candidate) * SLOPE * ((update > 0) & (update < 1))
                d_reset = d_candidate * own * SLOPE * ((reset > 0) & (reset < 1))
                inputs[t] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
                d_own = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
                grads[1][side] += h.T @ d_own
                grads[2][side] += d_own.sum(axis=0)
                later = later * update + d_own @ self.state[side].T
            rows, read = inputs.reshape(-1, 3 * units), columns.reshape(-1)
            for j in range(3 * units):
                grads[0][side, :, j] = np.bincount(read, rows[:, j], 256)
        return grads


def cut_windows(texts: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in rows of ``window`` bytes, the last of each text filled with zeros; rows per text."""
    counts = np.array([-(-len(t) // window) for t in texts])
    joined = b"".join(t.ljust(n * window, b"\0") for t, n in zip(texts, counts.tolist(), strict=True))
    return np.frombuffer(joined, np.uint8).reshape(-1, window), counts


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], units: int = UNITS, steps: int = STEPS, seed: int = 5) -> Network:
    """Fit a network to labelled windows with Adam."""
    network, rng = Network.new(languages, units, seed), np.random.default_rng(seed)
    weights = network.weights()
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(windows), BATCH)
        rate = LEARNING_RATE * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        grads = network.gradients(np.ascontiguousarray(windows[chosen].T), labels[chosen])
        for w, g, m, s in zip(weights, grads, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= rate * m / (np.sqrt(s) + 1e-8)
    return network


def classify(network: Network, texts: list[bytes]) -> np.ndarray:
    """Mean probability of each language over all positions of each text, which must not be empty."""
    windows, counts = cut_windows(texts)
    sums = np.empty((len(windows), len(network.languages)))
    at_once = min(WINDOWS_AT_ONCE, max(1, PROBABILITIES_AT_ONCE // (WINDOW * len(network.languages))))
    for i in range(0, len(windows), at_once):
        columns = np.ascontiguousarray(windows[i : i + at_once].T)
        found = network.probabilities(columns)
        found[columns == 0] = 0  # the filling, and zero bytes, which tell nothing
        sums[i : i + at_once] = found.sum(axis=0)
    totals = np.add.reduceat(sums, np.r_[0, np.cumsum(counts)[:-1]], axis=0)
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def fit_language_model(
    labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, documents: int = SAMPLE_DOCUMENTS, seed: int = 5
) -> Network | None:
    """A network trained on text and lang of ``labelled``; None if no row has both.  The label ``und`` counts as none.

    Every label is learned.  The sample has about ``per_language`` documents of
    each language, fewer if more than ``documents`` would come together, chosen
    by a hash of their text, and ``WINDOWS_PER_DOCUMENT`` windows spread over each.
    """
    usable = labelled.filter((F.col("lang") != UNKNOWN) & (F.length("text") > 0))
    counts = usable.groupBy("lang").count()
    languages = sorted(r["lang"] for r in counts.select("lang").collect())
    if not languages:
        return None
    per_language = max(1, min(per_language, documents // len(languages)))
    # One more than the square root above the wanted number leaves hardly any language without documents.
    wanted = per_language + 3 * per_language**0.5 + 3
    shares = F.broadcast(counts.select("lang", (F.lit(wanted) / F.col("count")).alias("share")))
    drawn = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) < F.col("share") * float(1 << 30)
    raw = F.encode("text", "UTF-8")
    places = F.sequence(F.lit(0), F.lit(WINDOWS_PER_DOCUMENT - 1))
    start = lambda i: F.floor(i * F.greatest(F.length(raw) - WINDOW, F.lit(0)) / WINDOWS_PER_DOCUMENT).cast("int") + 1
    sample = (
        usable.join(shares, "lang")
        .filter(drawn)
        .select("lang", F.explode(F.transform(places, lambda i: F.substring(raw, start(i), F.lit(WINDOW)))).alias("bytes"))
        .limit(2 * math.ceil(wanted) * WINDOWS_PER_DOCUMENT * len(languages))
        .toPandas()
        .sort_values(["lang", "bytes"])
    )
    if sample.empty:
        return None
    windows, _ = cut_windows([bytes(b) for b in sample["bytes"]])
    return train(windows, np.searchsorted(languages, sample["lang"].to_numpy(str)), languages, seed=seed)


def predict_language(text: Column, network: Network | None) -> Column:
    """lang_pred and score (0 to 1) of a text: ``und`` and 0 if it is null or has no letter."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in frames:
            out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
            read = texts.notna()
            if network is not None and read.any():
                likely = classify(network, [t.encode("utf-8", "replace") for t in texts[read]])
                out.loc[read, "lang_pred"] = np.array(network.languages, object)[likely.argmax(axis=1)]
                out.loc[read, "score"] = likely.max(axis=1)
            yield out

    return predicted(F.when(text.rlike(LETTER), text))


def identify_languages(documents: DataFrame, network: Network | None) -> DataFrame:
    """``documents`` with lang_pred and score, which replace columns of those names."""
    found = documents.drop("lang_pred", "score").withColumn("__found", predict_language(F.col("text"), network))
    return found.withColumns({"lang_pred": F.col("__found.lang_pred"), "score": F.col("__found.score")}).drop("__found")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def language_report(documents: DataFrame) -> DataFrame:
    """Train on three quarters of the documents, predict all of them."""
    network = fit_language_model(documents.filter(~held_out(F.col("doc_id"))).select("text", "lang"))
    found = identify_languages(documents.select("doc_id", "text"), network)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
