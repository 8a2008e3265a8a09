"""Language identification from averaged subword embeddings.

A text is the mean of the embeddings of its subwords, and a linear softmax over that mean
gives the language. Subwords are runs of two to four bytes inside a word, the gap before
and after it included, hashed into a fixed number of embeddings. Embeddings and softmax
are learned together by stochastic gradient descent. Rows held back from learning set the
temperature that makes the score a probability, and the score below which a prediction is
not to be relied on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiptally.llm import words
from shiptally.llm.storage import per_batch
from shiptally.session import ship_package

#: Answer for a text without letters.
UNKNOWN = "und"
BUCKET_BITS = 15
DIMENSIONS = 16
_LENGTHS = (2, 3, 4)

_GAP = 32
_FOLDED = np.full(256, _GAP, dtype=np.uint8)
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


def subwords(block: words.Block) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each subword of a block, and where those of each text begin."""
    n = len(block.text_at) - 1
    starts = block.text_at + np.arange(n + 1)
    data = np.full(starts[-1] + 1, _GAP, dtype=np.uint8)
    data[np.arange(len(block.data)) + np.repeat(np.arange(1, n + 1), np.diff(block.text_at))] = _FOLDED[block.data]
    data = np.append(data, np.full(max(_LENGTHS), _GAP, dtype=np.uint8))
    letter = data != _GAP
    places, buckets = [], []
    for length in _LENGTHS:
        size = starts[-1]
        inside = letter[:size] | letter[1:size + 1] if length == 2 else letter[1:size + 1].copy()
        for i in range(2, length - 1):
            inside &= letter[i:size + i]
        at = np.flatnonzero(inside)
        code = np.full(len(at), length, dtype=np.uint64)
        for i in range(length):
            code = code << np.uint64(8) | data[at + i]
        places.append(at)
        buckets.append((code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
    at, bucket = np.concatenate(places), np.concatenate(buckets)
    order = np.argsort(at, kind="stable")
    return bucket[order], np.searchsorted(at[order], starts)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class Model:
    languages: list[str]
    #: What each subword adds to each language's log-odds, divided by the temperature.
    logits: np.ndarray
    #: Predictions with a lower score are not accepted.
    least_score: float

    def scores(self, block: words.Block) -> np.ndarray:
        """A row for each text: the probability of each language."""
        bucket, edges = subwords(block)
        out = np.zeros((len(edges) - 1, len(self.languages)))
        for k in range(len(self.languages)):
            sums = np.zeros(len(bucket) + 1)
            np.cumsum(self.logits[:, k][bucket], out=sums[1:])
            out[:, k] = np.diff(sums[edges])
        return _softmax(out / np.maximum(1, np.diff(edges))[:, None])


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_labels: int,
        rounds: int = 4, rate: float = 20.0, seed: int = 0) -> np.ndarray:
    """Subwords' log-odds of each label. An example is the distinct buckets of a text and
    their shares."""
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, n_labels))
    steps = rounds * len(examples)
    for t, i in enumerate(np.concatenate([rng.permutation(len(examples)) for _ in range(rounds)])):
        bucket, share = examples[i]
        step = rate * (1 - t / steps)
        mean = share @ embeddings[bucket]
        error = _softmax(mean @ weights)
        error[labels[i]] -= 1
        back = weights @ error
        weights -= step / 100 * np.outer(mean, error)
        embeddings[bucket] -= share[:, None] * (step * back).astype(np.float32)
    return embeddings @ weights


def calibrate(logits: np.ndarray, labels: np.ndarray, least_accuracy: float) -> tuple[float, float]:
    """Temperature that makes the labels likeliest, and the lowest score from which on at
    least ``least_accuracy`` of the predictions are right; above 1 if there is none. One
    more wrong label than seen is reckoned with, so that no score becomes certainty."""
    if not len(labels):
        return 1.0, 0.0
    rows = np.arange(len(labels))
    heats = np.geomspace(0.02, 50, 81)
    doubt = 1 / (len(labels) + 2)

    def surprise(heat: float) -> float:
        logs = np.log(_softmax(logits / heat) + 1e-12)
        return -((1 - doubt) * logs[rows, labels] + doubt * logs.mean(axis=1)).mean()

    heat = min(heats, key=surprise)
    found = _softmax(logits / heat)
    score = found.max(axis=1)
    order = np.argsort(-score)
    right = np.cumsum(found.argmax(axis=1)[order] == labels[order]) / (rows + 1)
    good = np.flatnonzero(right >= least_accuracy)
    return float(heat), float(score[order][good[-1]]) if len(good) else 1.1


def _examples(batch: pa.RecordBatch):
    for block in words.blocks(batch.column(0)):
        bucket, edges = subwords(block)
        rows = [np.unique(bucket[lo:hi], return_counts=True) for lo, hi in zip(edges[:-1], edges[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(1).slice(block.rows.start, len(rows)),
             pa.array([b.astype("<u2").tobytes() for b, _ in rows], pa.binary()),
             pa.array([(n / max(1, n.sum())).astype("<f4").tobytes() for _, n in rows], pa.binary())],
            ["lang", "buckets", "shares"],
        )


def train(documents: DataFrame, sample: int = 3000, least_accuracy: float = 0.99) -> Model:
    """A model of the values of ``lang`` in ``documents`` (text, lang).

    Rows without a language or without letters teach nothing. About ``sample`` texts,
    equally many of each language, are drawn by a hash of the text, so that a repeated text
    is drawn once; one task learns from them and holds at most ``sample`` times 200 kB. A
    fifth of them only calibrates. Without any usable row the model knows no language.
    """
    ship_package(documents.sparkSession)
    usable = documents.select("text", F.col("lang").cast("string").alias("lang")).filter("lang is not null").filter(
        F.col("text").rlike(r"\p{L}")
    )
    # One row for each language.
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return Model([], np.zeros((1 << BUCKET_BITS, 0)), 0.0)
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, sample / len(languages) / counts[k])))
    draw = F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1 << 30)) / (1 << 30)
    drawn = usable.filter(draw < share[F.col("lang")]).dropDuplicates(["text", "lang"])
    number = {k: i for i, k in enumerate(languages)}

    def learn(table: pa.Table) -> pa.Table:
        # Sorted, so that the order in which rows arrive doesn't matter.
        rows = sorted(zip(*(table[c].to_pylist() for c in ("buckets", "shares", "lang")), strict=True))
        x = [(np.frombuffer(b, "<u2").astype(np.int64), np.frombuffer(s, "<f4")) for b, s, _ in rows]
        y = np.array([number[lang] for _, _, lang in rows])
        back = np.random.default_rng(1).random(len(x)) < 0.2
        if back.all():
            back[:] = False
        found = fit([e for e, b in zip(x, back, strict=True) if not b], y[~back], len(languages))
        held = np.array([s @ found[b] for (b, s), out in zip(x, back, strict=True) if out]).reshape(-1, len(languages))
        heat, least = calibrate(held, y[back], least_accuracy)
        return pa.table({"logits": [(found / heat).astype("<f4").tobytes()], "least": [least]})

    model = (
        per_batch(drawn, _examples, "lang string, buckets binary, shares binary")
        .withColumn("model", F.lit(0)).groupBy("model").applyInArrow(learn, "logits binary, least double").first()
    )
    if model is None:
        return Model([], np.zeros((1 << BUCKET_BITS, 0)), 0.0)
    logits = np.frombuffer(model["logits"], "<f4").reshape(-1, len(languages))
    return Model(languages, logits, model["least"])


def _predict(text: Column, model: Model) -> Column:
    @F.arrow_udf("lang string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        rows = [np.zeros((0, len(model.languages))), *(model.scores(b) for b in words.blocks(texts))]
        found = np.concatenate(rows)
        best = pa.array(model.languages).take(pa.array(found.argmax(axis=1)))
        return pa.StructArray.from_arrays([best, pa.array(found.max(axis=1))], ["lang", "score"])

    return predicted(text)


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with columns lang_pred, score and accepted.

    score is the probability of the predicted language, and accepted whether it is high
    enough to rely on. A text that is null or has no letters, or any text when the model
    knows no language, is ``und`` with score 0 and not accepted. Only ``text`` is looked at,
    so repeated rows agree. Existing columns of the three names are replaced.
    """
    ship_package(documents.sparkSession)
    spoken = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        lang, score = F.lit(UNKNOWN), F.lit(0.0)
    else:
        found = _predict(F.col("text"), model)
        lang = F.when(spoken, found["lang"]).otherwise(UNKNOWN)
        score = F.when(spoken, found["score"]).otherwise(0.0)
    return documents.withColumns({"lang_pred": lang, "score": score}).withColumn(
        "accepted", (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= model.least_score)
    )
