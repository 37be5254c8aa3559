"""A text-quality classifier: a small convolutional network over bytes, in numpy.

Learned filters look at overlapping chunks that cover the whole text.  Each
filter keeps its strongest answer, wherever in the text it was, and a last
layer combines the answers into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a chunk, and between the starts of two chunks.
CHUNK, STRIDE = 16, 4
#: Numbers that stand for a byte, and filters.
WIDTH, FILTERS = 8, 24
#: Distances at which a chunk is compared with the bytes before it, to tell repetition.
LAGS = range(2, 21)
#: The most labelled rows of each class that a model learns from, and the longest text among them.
SAMPLE, LONGEST = 600, 50_000
#: Chunks that are looked at together, which bounds memory for long texts.
_BLOCK = 1 << 14


@dataclass
class Model:
    bytes: np.ndarray  # 257 x WIDTH; the last row stands for the end of the text
    filters: np.ndarray  # (CHUNK * WIDTH + 2) x FILTERS; the last two rows weigh repetition and a constant
    weights: np.ndarray  # FILTERS + 1; the last one is a constant


def _chunks(text: str | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of chunks as byte numbers, with the largest share of each chunk that repeats what lies a lag before it."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.int16)
    count = max(1, -(-(len(data) - CHUNK) // STRIDE) + 1)
    data = np.concatenate([data, np.full((count - 1) * STRIDE + CHUNK - len(data), 256, np.int16)])
    for at in range(0, count, _BLOCK):
        first, last = at * STRIDE, (min(at + _BLOCK, count) - 1) * STRIDE + CHUNK
        part = data[first:last]
        repeats = np.zeros((len(part) - CHUNK) // STRIDE + 1, np.float32)
        for lag in LAGS:
            earlier = data[max(first - lag, 0) : last - lag] if last > lag else data[:0]
            same = np.zeros(len(part) + 1, np.int32)
            np.cumsum(part[len(part) - len(earlier) :] == earlier, out=same[len(part) - len(earlier) + 1 :])
            np.maximum(repeats, (same[CHUNK::STRIDE] - same[:-CHUNK:STRIDE]) / np.float32(CHUNK), out=repeats)
        yield np.lib.stride_tricks.sliding_window_view(part, CHUNK)[::STRIDE], repeats


def _inputs(model: Model, chunks: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    seen = model.bytes[chunks].reshape(len(chunks), -1)
    # Squared, so that chance matches count for little.
    return np.concatenate([seen, (repeats**4)[:, None], np.ones((len(chunks), 1), np.float32)], axis=1)


def _strongest(model: Model, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each filter's largest answer, with the chunk and the repetition it answered to."""
    best = np.full(FILTERS, -np.inf, np.float32)
    where, repeated = np.zeros((FILTERS, CHUNK), np.int16), np.zeros(FILTERS, np.float32)
    for chunks, repeats in _chunks(text):
        answers = _inputs(model, chunks, repeats) @ model.filters
        at = answers.argmax(axis=0)
        top = answers[at, np.arange(FILTERS)]
        new = top > best
        best[new], where[new], repeated[new] = top[new], chunks[at[new]], repeats[at[new]]
    return best, where, repeated


def score(model: Model, text: str | None) -> float:
    """The probability that `text`, null counting as empty, is of good quality."""
    pooled = np.maximum(_strongest(model, text)[0], 0)
    return float(1 / (1 + np.exp(-np.clip(pooled @ model.weights[:-1] + model.weights[-1], -30, 30))))


def fit(texts: list[str | None], good: list[int], epochs: int = 12, seed: int = 0) -> Model:
    """Learn from whole `texts`, of which those marked 1 are good.  Both classes weigh the same.

    Without examples of both there is nothing to tell apart, and every text scores 0.5.
    """
    rng = np.random.default_rng(seed)
    model = Model(
        rng.normal(0, 0.5, (257, WIDTH)).astype(np.float32),
        rng.normal(0, 0.1, (CHUNK * WIDTH + 2, FILTERS)).astype(np.float32),
        np.append(rng.normal(0, 0.3, FILTERS), 0.0).astype(np.float32),
    )
    if len(set(good)) < 2:
        model.weights[:] = 0
        return model
    values = [model.bytes, model.filters, model.weights]
    mean, spread = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    good = np.asarray(good)
    share = np.where(good == 1, 0.5 / max(1, (good == 1).sum()), 0.5 / max(1, (good != 1).sum())) * len(good)
    step, batch = 0, 16
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs) + 0.0005
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            slopes = [np.zeros_like(v) for v in values]
            for n in order[at : at + batch]:
                best, chunks, repeats = _strongest(model, texts[n])
                pooled = np.maximum(best, 0)
                error = (1 / (1 + np.exp(-(pooled @ model.weights[:-1] + model.weights[-1]))) - good[n]) * share[n] / batch
                slopes[2] += error * np.append(pooled, 1)
                back = error * model.weights[:-1] * (best > 0)
                slopes[1] += _inputs(model, chunks, repeats).T * back
                own = (model.filters[:-2] * back).T.reshape(FILTERS, CHUNK, WIDTH)
                np.add.at(slopes[0], chunks, own)
            step += 1
            for value, slope, m, v in zip(values, slopes, mean, spread):
                slope += 1e-4 * value
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return model


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, longest: int = LONGEST) -> Model:
    """A model fitted to labelled documents: `docs` (doc_id, text), `labels` (doc_id, quality).

    It learns from at most `sample` rows of each class, picked by a hash of
    their ids, whose texts have up to `longest` characters.  Labels that are
    null or have no document are passed over.
    """
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
    texts = docs.where(F.coalesce(F.length("text"), F.lit(0)) <= longest).select("doc_id")
    picked = known.join(texts, "doc_id", "left_semi").withColumn("place", F.xxhash64("doc_id"))
    ids = [picked.where(chosen).orderBy("place", "doc_id").limit(sample) for chosen in ("quality = 1", "quality != 1")]
    # Two samples at most, so they can be sent to all executors.  Where rows share an id, the shortest text
    # stands for it, so that the driver receives one text of bounded length for each label.
    short = docs.where(F.coalesce(F.length("text"), F.lit(0)) <= longest).select("doc_id", F.struct(F.length("text").alias("chars"), "text").alias("least"))
    rows = short.join(F.broadcast(ids[0].union(ids[1])), "doc_id").groupBy("place", "doc_id", "quality").agg(F.min("least").alias("least"))
    rows = rows.orderBy("place", "doc_id", "quality").select("least.text", "quality").collect()
    return fit([r.text for r in rows], [int(r.quality == 1) for r in rows])


def scores(text: Column, model: Model) -> Column:
    """`score` of every whole text."""

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([score(model, t) for t in texts], dtype="float64")

    return of(text)
