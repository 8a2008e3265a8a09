"""Quality classifier learned without labelled documents.

Simple labellers each look at one measure of a text and say good, bad or nothing. How
far each can be trusted is estimated by expectation-maximisation from how they agree over
the whole corpus, and gives every pattern of votes a probability of being good. On those
a linear scorer over hashed byte trigrams and binned measures is trained, which then
judges every document, also where the labellers say nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiptally.llm import words
from shiptally.llm.storage import per_batch
from shiptally.llm.text_stats import MEASURES, measure
from shiptally.session import ship_package

#: measure, then the ranges (low, high) in which it speaks for a good and for a bad text.
LABELLERS = (
    ("symbols", (0.0, 0.01), (0.05, 1.0)),
    ("short_words", (0.15, 0.5), (0.0, 0.05)),
    ("repeats", (0.0, 0.05), (0.3, 1.0)),
    ("long_repeats", (0.0, 0.02), (0.25, 1.0)),
    ("capitals", (0.0, 0.1), (0.3, 1.0)),
    ("lone_marks", (0.0, 0.02), (0.1, 1.0)),
    ("word_bytes", (4.5, 7.5), (8.0, 1e9)),
)
#: Below so many words the labellers say nothing.
LEAST_WORDS = 20
TRIGRAMS = 1 << 12
BINS = 8
FEATURES = TRIGRAMS + BINS * len(MEASURES)
#: Upper ends of the bins of each measure but the last bin.
_EDGES = {
    "words": (5, 20, 50, 100, 300, 1000, 3000), "word_bytes": (4, 5, 5.5, 6.5, 7.5, 8.5, 10),
}
_SHARES = (0.01, 0.03, 0.06, 0.12, 0.2, 0.3, 0.5)


def votes(measures: np.ndarray) -> np.ndarray:
    """A row of votes for each text: 1 good, 0 bad, 2 nothing."""
    out = np.full((len(measures), len(LABELLERS)), 2, dtype=np.int64)
    for i, (name, good, bad) in enumerate(LABELLERS):
        x = measures[:, MEASURES.index(name)]
        out[(x >= good[0]) & (x <= good[1]), i] = 1
        out[(x >= bad[0]) & (x <= bad[1]), i] = 0
    out[measures[:, 0] < LEAST_WORDS] = 2
    return out


_PLACES = 3 ** np.arange(len(LABELLERS))


def trust(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a text with each pattern of votes is good.

    Starts from the belief that a text which any labeller calls bad is bad, then takes
    turns between each labeller's accuracy on good and on bad texts and the probability of
    each pattern under them. Silence is no evidence.
    """
    said = (patterns[:, :, None] == np.arange(2)).astype(float)
    good = np.where(said[:, :, 0].any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        accuracy = np.einsum("cp,plv->clv", weight, said) + 0.5
        accuracy /= accuracy.sum(axis=2, keepdims=True)
        prior = (weight.sum(1) + 1) / (weight.sum() + 2)
        odds = np.log(prior)[:, None] + np.einsum("clv,plv->cp", np.log(accuracy), said)
        new = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -50, 50)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


def _bins(measures: np.ndarray) -> np.ndarray:
    columns = [np.searchsorted(_EDGES.get(m, _SHARES), measures[:, i]) + BINS * i for i, m in enumerate(MEASURES)]
    return TRIGRAMS + np.column_stack(columns)


def _trigrams(data: np.ndarray) -> np.ndarray:
    b = data.astype(np.uint32)
    code = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 12)


def features(block: words.Block) -> np.ndarray:
    """Trigram shares, scaled, and one mark in the bins of each measure."""
    out = np.zeros((len(block.text_at) - 1, FEATURES), dtype=np.float32)
    for i, (lo, hi) in enumerate(zip(block.text_at[:-1], block.text_at[1:], strict=True)):
        if hi - lo > 2:
            out[i, :TRIGRAMS] = np.bincount(_trigrams(block.data[lo:hi]), minlength=TRIGRAMS) / (hi - lo - 2)
    out[:, :TRIGRAMS] *= SCALE
    np.put_along_axis(out, _bins(measure(block)), 1, axis=1)
    return out


#: Brings trigram shares to the size of the marks.
SCALE = 30.0


@dataclass
class Scorer:
    weights: np.ndarray
    bias: float

    def score(self, block: words.Block) -> np.ndarray:
        """Log-odds that each text is good; minus infinity for a text without words."""
        data, at = block.data, block.text_at
        sums = np.zeros(len(data) + 1)
        if len(data) > 2:
            np.cumsum(self.weights[_trigrams(data)], out=sums[1:-2])
            sums[-2:] = sums[-3]
        n = np.maximum(0, np.diff(at) - 2)
        shares = (sums[at[:-1] + n] - sums[at[:-1]]) / np.maximum(1, n)
        marks = self.weights[_bins(measure(block))].sum(axis=1)
        return np.where(np.diff(block.first) > 0, shares * SCALE + marks + self.bias, -np.inf)


def fit(x: np.ndarray, good: np.ndarray, rounds: int = 300, rate: float = 0.05, decay: float = 1e-3) -> Scorer:
    """Logistic regression on probabilities, by Adam over all rows at once."""
    w, m, v = (np.zeros(x.shape[1] + 1) for _ in range(3))
    for t in range(1, rounds + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ w[:-1].astype(np.float32) + w[-1], -30, 30)))
        error = ((p - good) / len(good)).astype(np.float32)
        grad = np.append(error @ x + decay * w[:-1], error.sum())
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return Scorer(w[:-1], float(w[-1]))


def _vote_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for block in words.blocks(batch.column(0)):
        pattern, n = np.unique(votes(measure(block)) @ _PLACES, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pattern), pa.array(n)], ["pattern", "n"])


def train(documents: DataFrame, sample: int = 4000) -> Scorer:
    """A scorer for ``documents`` (text).

    Labellers are weighed over all documents. The scorer is fitted to about ``sample`` of
    them, drawn by a hash of the text, in one task; that bounds the task's memory to
    ``sample`` times 17 kB.
    """
    ship_package(documents.sparkSession)
    text = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    # At most 3 ** 7 patterns.
    seen = per_batch(text, _vote_rows, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).collect()
    if not seen:
        return Scorer(np.zeros(FEATURES), 0.0)
    codes, counts = np.array([r["pattern"] for r in seen]), np.array([r["n"] for r in seen])
    good = dict(zip(codes.tolist(), trust(codes[:, None] // _PLACES % 3, counts).tolist(), strict=True))

    def example_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batch.column(0)):
            belief = [good[p] for p in (votes(measure(block)) @ _PLACES).tolist()]
            x = [row.tobytes() for row in features(block)]
            yield pa.RecordBatch.from_arrays([pa.array(belief), pa.array(x, pa.binary())], ["good", "features"])

    def fit_all(table: pa.Table) -> pa.Table:
        x = np.frombuffer(b"".join(table["features"].to_pylist()), dtype=np.float32).reshape(-1, FEATURES)
        found = fit(x, table["good"].to_numpy())
        return pa.table({"weights": [found.weights.tolist()], "bias": [found.bias]})

    share = min(1.0, sample / int(counts.sum()))
    drawn = text.filter(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30)) <= int(share * (1 << 30)))
    model = (
        per_batch(drawn, example_rows, "good double, features binary")
        .withColumn("model", F.lit(0)).groupBy("model").applyInArrow(fit_all, "weights array<double>, bias double").first()
    )
    return Scorer(np.array(model["weights"]), model["bias"]) if model else Scorer(np.zeros(FEATURES), 0.0)


def score(text: Column, scorer: Scorer) -> Column:
    """Log-odds that a text is good; minus infinity for null or a text without words."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(scorer.score(b) for b in words.blocks(texts))]))

    return scored(text)


def accept_documents(documents: DataFrame, sample: int = 4000, least: float = 0.0) -> DataFrame:
    """The rows of ``documents`` that :func:`judge_documents` accepts, with their columns."""
    return documents.filter(score(F.col("text"), train(documents, sample)) >= least)


def judge_documents(documents: DataFrame, sample: int = 4000, least: float = 0.0) -> DataFrame:
    """``documents`` with columns quality_score and accepted (score of at least ``least``).

    Every row is judged by its text alone, so repeated rows agree and nulls elsewhere do
    not matter. A text without words, null included, is not accepted. Existing columns
    of the two names are replaced. An empty table gives an empty result.
    """
    return documents.withColumn("quality_score", score(F.col("text"), train(documents, sample))).withColumn(
        "accepted", F.col("quality_score") >= least
    )
