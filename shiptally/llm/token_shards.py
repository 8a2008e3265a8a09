"""Tokens written to disk in training order.

Documents, each with an end token, form one stream of tokens that is cut into sequences
of equal length. A keyed permutation gives every sequence its slot in the training order:
a Feistel network over the next even number of bits, walked on until it lands on a slot
that exists. Slots are cut into ranges, one shard each. All records of a shard have the
same size, so a reader that knows how far it has come seeks there and reads on.

A record is the sequence's tokens as little-endian unsigned 16-bit integers and a line
feed, written by Spark's text writer, so shards can lie in any store Spark can write to.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiptally.llm import bpe, words
from shiptally.llm.storage import configured, per_batch, released_shuffles, stored
from shiptally.session import ship_package

ROUNDS = 6
#: Shards are written in so many passes over the stored tokens. Each pass needs shuffle space
#: for its own shards only.
PASSES = 3
#: Longer texts are encoded in parts of about this many bytes.
PART_BYTES = 1 << 20
#: A space before a visible character: every encoding has a token boundary there.
_SAFE_CUT = re.compile(rb" (?=[!-~\xC3])")


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Each of ``numbers`` below ``size`` at its place in a permutation chosen by ``key``."""
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = words.mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + words.mix(np.array([key], dtype=np.uint64)))
    out = numbers.astype(np.uint64)
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        left, right = out[walking] >> shift, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (words.mix(right + k) & mask)
        out[walking] = left << shift | right
        walking = out >= size
    return out.astype(np.int64)


def slot(sequence: Column, size: int, key: int) -> Column:
    @F.arrow_udf("long")
    def placed(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(), size, key))

    return placed(sequence)


def _parts(texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """``texts`` in parts of about PART_BYTES that encode as in the whole text, and
    whether a part is a text's last. Without a safe place a text stays in one part."""
    parts, last, held = [], [], 0
    for text in texts:
        data, lo = memoryview(text.as_buffer()), 0
        while lo is not None:
            cut = _SAFE_CUT.search(data, lo + PART_BYTES)
            hi = cut.start() if cut else len(data)
            parts.append(bytes(data[lo:hi]))
            last.append(cut is None)
            held += hi - lo
            lo = hi if cut else None
            if held >= PART_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.string()), pa.array(last)], ["text", "last"])
                parts, last, held = [], [], 0
    if parts:
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.string()), pa.array(last)], ["text", "last"])


def _stream(encode, end_token: int, length: int):
    """A task's texts as one run of tokens, each text with an end token, in rows of
    ``length`` tokens. No row grows with the length of a text."""
    end, width = np.array([end_token], dtype="<u2").tobytes(), 2 * length

    def rows(task: int, start: int, tokens: bytes) -> pa.RecordBatch:
        cut = [tokens[i:i + width] for i in range(0, len(tokens), width)]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(cut), task)), pa.array(start + np.arange(len(cut)) * length),
             pa.array([len(t) // 2 for t in cut], pa.int64()), pa.array(cut, pa.binary())],
            ["task", "start", "size", "tokens"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, at, held = TaskContext.get().partitionId(), 0, b""
        for part in (out for texts in batches for part in _parts(texts.column(0)) for out in encode(part)):
            pieces = [held]
            for ids, last in zip(part.column("token_ids"), part.column("last").to_pylist(), strict=True):
                pieces.append(np.frombuffer(ids.as_buffer(), "<u4").astype("<u2").tobytes())
                if last:
                    pieces.append(end)
            held = b"".join(pieces)
            whole = len(held) - len(held) % width
            yield rows(task, at, held[:whole])
            at, held = at + whole // 2, held[whole:]
        if held:
            yield rows(task, at, held)

    return run


def _check_ids(vocabulary: str, end_token: int) -> None:
    with open(vocabulary, encoding="utf-8") as f:
        spec = json.load(f)
    ids = [*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"]), end_token]
    if max(ids) > 0xFFFF:
        raise ValueError(f"token id {max(ids)} does not fit into 16 bits")


def write_shards(
    documents: DataFrame, path: str, vocabulary: str, end_token: int = 50256,
    length: int = 1024, shard_records: int = 8192, key: int = 0,
) -> DataFrame:
    """Write ``documents`` (text) as shards under ``path`` and return their records.

    Every token is written once; the last sequence is filled up with end tokens. A null
    or empty text is an end token alone. Repeated rows are written each. Without documents
    nothing is written and the result is empty. A vocabulary with ids above 65,535 is an
    error. For the result see :func:`read_shards`.
    """
    _check_ids(vocabulary, end_token)
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    encoded = texts.mapInArrow(
        _stream(bpe.encoder(documents, vocabulary), end_token, length), "task long, start long, size long, tokens binary"
    )
    # Few texts at a time, as each may be long. Written before the tokens are numbered, so
    # a repeated task cannot change any place.
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "256"}):
        streams = stored(encoded, compression="zstd")
    # One row for each task.
    sizes = streams.groupBy("task").agg(F.sum("size").alias("total"))
    bases = stored(sizes.select("task", "total", (F.sum("total").over(Window.orderBy("task")) - F.col("total")).alias("base")))
    total = bases.agg(F.sum("total")).first()[0] or 0
    n_sequences = -(-total // length)
    if not n_sequences:
        return spark.createDataFrame([], _RECORD)
    begin = F.col("base") + F.col("start")
    pieces = (
        streams.join(bases, "task")
        .select(begin.alias("begin"), "size", "tokens")
        .withColumn("sequence", F.explode(F.sequence(
            F.floor(F.col("begin") / length), F.floor((F.col("begin") + F.col("size") - 1) / length))))
        .withColumn("skip", F.greatest(F.lit(0), F.col("sequence") * length - F.col("begin")))
        .withColumn("at", F.greatest(F.lit(0), F.col("begin") - F.col("sequence") * length))
        .select(
            slot(F.col("sequence"), n_sequences, key).alias("slot"), "at",
            F.substring("tokens", (F.col("skip") * 2 + 1).cast("int"), ((length - F.col("at")) * 2).cast("int")).alias("part"),
        )
        .withColumn("shard", F.floor(F.col("slot") / shard_records))
    )
    joined = F.aggregate(
        F.array_sort(F.collect_list(F.struct("at", "part"))), F.lit(b""), lambda done, p: F.concat(done, p["part"])
    )
    filler = F.lit(np.full(length, end_token, dtype="<u2").tobytes())
    record = F.substring(F.concat("tokens", filler), 1, 2 * length)
    n_shards = -(-n_sequences // shard_records)
    edges = sorted({n_shards * i // PASSES for i in range(PASSES + 1)})
    with released_shuffles(spark):
        for lo, hi in pairwise(edges):
            (
                pieces.filter((F.col("shard") >= lo) & (F.col("shard") < hi))
                .repartition("shard").groupBy("shard", "slot").agg(joined.alias("tokens"))
                .select("shard", "slot", record.cast("string").alias("value"))
                .sortWithinPartitions("shard", "slot").drop("slot")
                .write.partitionBy("shard").mode("append" if lo else "errorifexists").text(path)
            )
    return read_shards(spark, path, length, shard_records)


_RECORD = "slot long, shard long, byte_offset long, tokens binary"


def read_shards(spark: SparkSession, path: str, length: int, shard_records: int, from_slot: int = 0) -> DataFrame:
    """Records from ``from_slot`` on: slot, shard, byte_offset in its file and tokens.

    Shards before that slot are not read.
    """
    ship_package(spark)
    stride = 2 * length + 1

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for shard, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data = memoryview(content.as_buffer())
            for lo in range(0, len(data) // stride, 1024):
                number = np.arange(lo, min(lo + 1024, len(data) // stride))
                tokens = [data[i * stride:(i + 1) * stride - 1].tobytes() for i in number.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number + shard * shard_records), pa.array(np.full(len(number), shard)),
                     pa.array(number * stride), pa.array(tokens, pa.binary())],
                    ["slot", "shard", "byte_offset", "tokens"],
                )

    files = spark.read.format("binaryFile").load(path).filter(F.col("shard") >= from_slot // shard_records)
    return per_batch(files.select(F.col("shard").cast("long").alias("shard"), "content"), rows, _RECORD).filter(
        F.col("slot") >= from_slot
    )
