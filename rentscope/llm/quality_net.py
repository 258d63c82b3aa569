"""Score whole texts for quality with a small convolutional network on bytes.

Learned filters slide over overlapping chunks that cover the whole text. Each
chunk keeps every filter's strongest response (max-pooling); the responses,
averaged over the chunks, and how much shorter than a chunk the text is give
one probability that a reader would mark it as good. A filter is a table of one weight per position and byte, so a
convolution is a few table lookups in numpy.

Scale: scoring runs in Arrow batches where the text is read, without a
shuffle, in slices of bounded memory. Fitting uses at most ``sample``
labelled texts of at most ``longest`` bytes; the network has about 20,000
weights and travels with the task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm import words
from rentscope.llm.sampling import labelled_sample

WIDTH, FILTERS = 5, 16
CHUNK, STEP = 256, 224
SLICE = 1 << 15  # bytes convolved at a time


@dataclass
class Network:
    """``taps`` (WIDTH, 256, FILTERS), ``bias`` (FILTERS), ``weights`` (FILTERS + 1, the last
    one for shortness) and ``base``."""

    taps: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    base: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.taps, self.bias, self.weights, self.base]


def respond(taps: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Every filter's response at every position of ``data`` (last axis)."""
    room = data.shape[-1] - WIDTH + 1
    out = taps[0].take(data[..., :room], axis=0)
    for k in range(1, WIDTH):
        out += taps[k].take(data[..., k : k + room], axis=0)
    return out


def chunk_starts(size: int) -> np.ndarray:
    """Where the chunks of a text of ``size`` bytes start; the last one ends the
    text."""
    return np.arange(0, max(1, size - CHUNK + STEP), STEP)


def shortness(sizes: np.ndarray) -> np.ndarray:
    """The share of a chunk that a text leaves empty."""
    return np.maximum(0, 1 - np.asarray(sizes) / CHUNK)


def score_texts(net: Network, column: pa.Array) -> np.ndarray:
    """The probability of good quality per text. NULL and empty texts are scored
    as zero bytes, which gives all of them the same value."""
    data, offsets = words.buffers(column)
    pooled = np.zeros((len(offsets) - 1, FILTERS))
    n_chunks = np.array([len(chunk_starts(s)) for s in np.diff(offsets)], np.int64)
    # Long texts are convolved in slices; each slice holds whole chunks.
    jobs: list[tuple[int, int, int]] = []  # row, first byte, end
    held = 0

    def flush() -> None:
        nonlocal held
        if not jobs:
            return
        pad = np.zeros(WIDTH, np.uint8)
        pieces, bounds, rows, at = [], [], [], 0
        for row, low, high in jobs:
            part = data[low:high]
            pieces += [part, pad]
            starts = chunk_starts(high - low)
            ends = np.minimum(starts + CHUNK, max(high - low, WIDTH)) - WIDTH + 1
            bounds.append(np.stack([starts, np.maximum(ends, starts + 1)], 1) + at)
            rows.append(np.full(len(starts), row))
            at += len(part) + WIDTH
        answers = respond(net.taps, np.concatenate([*pieces, pad]))
        best = np.maximum.reduceat(answers, np.concatenate(bounds).ravel(), axis=0)[::2]
        np.add.at(pooled, np.concatenate(rows), np.tanh(best + net.bias))
        jobs.clear()
        held = 0

    whole = SLICE // STEP * STEP
    for row, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        while high - low > whole + CHUNK:
            jobs.append((row, low, low + whole - STEP + CHUNK))
            low += whole
            flush()
        jobs.append((row, low, high))
        held += high - low
        if held > SLICE:
            flush()
    flush()
    features = np.column_stack([pooled / n_chunks[:, None], shortness(np.diff(offsets))])
    return 1 / (1 + np.exp(-(features @ net.weights + net.base[0])))


def fit(texts: list[bytes], good: np.ndarray, passes: int = 14, seed: int = 7, batch: int = 32) -> Network:
    """Train by gradient descent (Adam). The same input gives the same network.
    Without texts, every text scores one half."""
    rng = np.random.default_rng(seed)
    net = Network(
        rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32), rng.normal(0, 0.5, FILTERS + 1).astype(np.float32), np.zeros(1, np.float32),
    )
    if not texts:
        net.weights[:] = 0
    chunks, rooms = [], []  # the bytes of each chunk, and how many positions hold text
    for text in texts:
        starts = chunk_starts(len(text))
        padded = np.frombuffer(text + bytes(CHUNK), np.uint8)
        chunks.append(padded[starts[:, None] + np.arange(CHUNK)])
        rooms.append(np.maximum(1, np.minimum(CHUNK, len(text) - starts) - WIDTH + 1))
    short = shortness([len(t) for t in texts])
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parts()]
    step = 0
    for turn in range(passes):
        rate = 0.01 * 0.5 * (1 + np.cos(np.pi * turn / passes))
        order = rng.permutation(len(texts))
        for low in range(0, len(order), batch):
            some = order[low : low + batch]
            counts = np.array([len(chunks[i]) for i in some])
            x = np.concatenate([chunks[i] for i in some])
            answers = respond(net.taps, x)
            answers[np.arange(answers.shape[1]) >= np.concatenate([rooms[i] for i in some])[:, None]] = -np.inf
            peak = answers.argmax(1)
            h = np.tanh(np.take_along_axis(answers, peak[:, None], 1)[:, 0] + net.bias)
            pooled = np.add.reduceat(h, np.concatenate([[0], np.cumsum(counts)[:-1]])) / counts[:, None]
            pooled = np.column_stack([pooled, short[some]])
            p = 1 / (1 + np.exp(-(pooled @ net.weights + net.base[0])))
            error = (p - good[some]) / len(some)
            back = np.repeat(error / counts, counts)[:, None] * net.weights[:-1] * (1 - h * h)
            taps = np.empty_like(net.taps)
            for k in range(WIDTH):
                seen = np.take_along_axis(x, peak + k, 1).astype(np.int64) * FILTERS + np.arange(FILTERS)
                taps[k] = np.bincount(seen.ravel(), back.ravel(), 256 * FILTERS).reshape(256, FILTERS)
            step += 1
            for value, slope, (m, v) in zip(
                net.parts(), (taps, back.sum(0), pooled.T @ error, error.sum(keepdims=True)), moments, strict=True
            ):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def learn(documents: DataFrame, labels: DataFrame, sample: int = 3000, longest: int = 1 << 16) -> Network:
    """A network from ``labels`` (doc_id, quality 0 or 1) of ``documents``
    (doc_id, text). Uses the texts of at most ``sample`` labelled ids, chosen by
    a hash of the id, and none over ``longest`` bytes, so the driver holds their
    product at most."""
    chosen = labelled_sample(labels, "quality", sample)
    rows = (
        documents.select("doc_id", "text")
        .where(F.octet_length("text").between(1, longest))
        .join(F.broadcast(chosen), "doc_id")  # at most ``sample`` rows
        .select("doc_id", "quality", "text")
        .toPandas()
        .sort_values(["doc_id", "text"])
    )
    return fit([t.encode() for t in rows["text"]], (rows["quality"].to_numpy() == 1).astype(float))


def score(text: Column, net: Network) -> Column:
    """The probability (0 to 1) that a text is good. NULL and empty texts get
    the value of zero bytes."""
    from pyspark.sql.functions import arrow_udf

    return arrow_udf(lambda column: pa.array(score_texts(net, column)), "double")(text)
