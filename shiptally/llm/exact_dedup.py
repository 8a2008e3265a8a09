"""Exact duplicates by lookup in a minimal perfect hash index of known texts.

Texts are equal when their characters agree once white space is deleted. The index
covers digests that are already known to have a winner. It is cut by digest into
buckets of bounded size, each with a minimal perfect hash: a slot per digest and no
empty slots. A slot holds the whole digest and where the winner is, so a lookup reads
one slot and compares all bytes; a digest the index has never seen cannot pass as known.
Digests that are not in the index are grouped among themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiptally.llm import words
from shiptally.llm.storage import stored
from shiptally.session import ship_package

SPACES = " \t\n\x0b\x0c\r"
#: Digests in a bucket on average. Digests spread evenly, so no bucket is much larger.
BUCKET_KEYS = 4096
#: Digests that share one displacement, on average.
_CELL_KEYS = 3
_TURN = 0x9E3779B97F4A7C15

_INDEX = "bucket long, cells binary, digests binary, winners array<long>, keys array<long>, sizes array<long>"


def digests(documents: DataFrame) -> DataFrame:
    """doc_id, text_key (of the text as it is), digest (without white space) and n_points."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_key"),
        F.unhex(F.sha2(F.translate(text, SPACES, ""), 256)).alias("digest"),
        F.length(text).cast("long").alias("n_points"),
    )


def winners(rows: DataFrame) -> DataFrame:
    """The row that stays of each digest: most code points, then smallest doc_id and text_key."""
    order = F.struct(-F.col("n_points"), F.col("doc_id").isNull(), "doc_id", "text_key")
    return rows.groupBy("digest").agg(F.min(order).alias("one"), F.count("*").alias("group_size")).select(
        "digest", F.col("one.doc_id").alias("keep_id"), F.col("one.text_key").alias("keep_key"), "group_size"
    )


def _cells(keys: np.ndarray, cells: int) -> np.ndarray:
    return (keys.view("<u8").reshape(-1, 4)[:, 1] % np.uint64(cells)).astype(np.int64)


def _places(keys: np.ndarray, turn, slots: int) -> np.ndarray:
    """Slot of each digest in a given turn, before its cell is shifted."""
    part = keys.view("<u8").reshape(-1, 4)
    return words.mix(part[:, 2] + np.uint64(_TURN) * np.asarray(turn, dtype=np.uint64)) % np.uint64(slots)


def _slots(keys: np.ndarray, cells: np.ndarray, slots: int) -> np.ndarray:
    turn, shift = np.divmod(cells[_cells(keys, len(cells))], np.uint64(slots))
    return ((_places(keys, turn, slots) + shift) % np.uint64(slots)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """A displacement for each cell that gives all ``keys`` (n x 32 bytes, distinct)
    slots of their own below n. Fullest cells are placed first."""
    n = len(keys)
    out = np.zeros(-(-n // _CELL_KEYS), dtype=np.uint64)
    cell = _cells(keys, len(out))
    order = np.argsort(cell, kind="stable")
    edges = np.searchsorted(cell[order], np.arange(len(out) + 1))
    taken = np.zeros(2 * n, dtype=bool)
    for c in sorted(range(len(out)), key=lambda c: edges[c] - edges[c + 1]):
        own = order[edges[c]:edges[c + 1]]
        if not len(own):
            break
        for turn in range(1 << 20):
            base = _places(keys[own], turn, n).astype(np.int64)
            if len(np.unique(base)) < len(base):
                continue
            busy = taken[base[0]:base[0] + n].copy()
            for b in base[1:]:
                busy |= taken[b:b + n]
            shift = int(np.argmin(busy))
            if not busy[shift]:
                slot = (base + shift) % n
                taken[slot] = taken[slot + n] = True
                out[c] = turn * n + shift
                break
        else:
            raise ValueError("two equal digests in one bucket")
    return out


def _build(table: pa.Table) -> pa.Table:
    keys = np.frombuffer(b"".join(table["digest"].to_pylist()), dtype=np.uint8).reshape(-1, 32)
    cells = perfect_hash(keys)
    order = np.argsort(_slots(keys, cells, len(keys)))
    return pa.table(
        {
            "bucket": table["bucket"].slice(0, 1),
            "cells": [cells.tobytes()],
            "digests": [keys[order].tobytes()],
            "winners": [table["keep_id"].take(pa.array(order)).to_pylist()],
            "keys": [table["keep_key"].take(pa.array(order)).to_pylist()],
            "sizes": [table["group_size"].take(pa.array(order)).to_pylist()],
        },
        schema=pa.schema([("bucket", pa.int64()), ("cells", pa.binary()), ("digests", pa.binary()),
                          ("winners", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64())),
                          ("sizes", pa.list_(pa.int64()))]),
    )


def _bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_buckets)).alias("bucket")


def build_index(known: DataFrame) -> tuple[DataFrame, int]:
    """Index over ``known`` (digest, keep_id, group_size; a digest once) and its number
    of buckets, which grows with the table. keep_key, the text_key of the winner, is optional."""
    ship_package(known.sparkSession)
    if "keep_key" not in known.columns:
        known = known.withColumn("keep_key", F.lit(None).cast("long"))
    known = stored(known)
    n_buckets = max(1, -(-known.count() // BUCKET_KEYS))
    buckets = known.select(_bucket(n_buckets), "digest", "keep_id", "keep_key", "group_size").groupBy("bucket")
    return stored(buckets.applyInArrow(_build, _INDEX)), n_buckets


def _find(asked: pa.Table, index: pa.Table) -> pa.Table:
    n = len(asked)
    winner, key, size = [None] * n, [None] * n, [None] * n
    if n and len(index):
        keys = np.frombuffer(b"".join(asked["digest"].to_pylist()), dtype=np.uint8).reshape(-1, 32)
        known = np.frombuffer(index["digests"][0].as_py(), dtype=np.uint8).reshape(-1, 32)
        slot = _slots(keys, np.frombuffer(index["cells"][0].as_py(), dtype=np.uint64), len(known))
        hit = (known[slot] == keys).all(axis=1)
        at = pa.array(slot, mask=~hit)
        winner = index["winners"].combine_chunks().flatten().take(at)
        key = index["keys"].combine_chunks().flatten().take(at)
        size = index["sizes"].combine_chunks().flatten().take(at)
    return pa.table({"digest": asked["digest"], "keep_id": pa.array(winner, pa.int64()), "keep_key": pa.array(key, pa.int64()),
                     "group_size": pa.array(size, pa.int64())})


def look_up(asked: DataFrame, index: DataFrame, n_buckets: int) -> DataFrame:
    """Winner and group size of each ``asked`` digest (distinct); nulls where unknown.

    Where more digests are asked for than the index holds, those of a bucket are dealt over
    several groups with a copy of the bucket each, so that no group grows with the table.
    """
    ship_package(asked.sparkSession)
    asked = stored(asked)
    parts = max(1, -(-asked.count() // (n_buckets * BUCKET_KEYS)))
    part = F.pmod(F.xxhash64("digest", F.lit(1)), F.lit(parts)).alias("part")
    copies = index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return (
        asked.select(_bucket(n_buckets), part, "digest").groupBy("bucket", "part")
        .cogroup(copies.groupBy("bucket", "part"))
        .applyInArrow(_find, "digest binary, keep_id long, keep_key long, group_size long")
    )


def find_copies(documents: DataFrame, earlier: tuple[DataFrame, int] | None = None) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) with the row that stays of its group.

    ``earlier`` is the :func:`build_index` of the :func:`winners` of data seen before. A text
    it knows keeps the row and group size found then, so its new copies all go; only other
    texts are grouped. Without it, the repeated texts of ``documents`` are indexed first.

    Returns doc_id, keep_id, group_size, kept, text_sha256 and text_key. A null text is
    empty. Among equal texts the one with most code points stays, then the smallest
    doc_id, a null doc_id last. Rows that repeat a document count each, and those with
    the doc_id and text of the one that stays are all flagged kept. An empty table gives an empty result.
    """
    rows = stored(digests(documents))
    index, n_buckets = earlier or build_index(winners(rows).filter("group_size > 1"))
    answers = stored(look_up(rows.select("digest").distinct(), index, n_buckets))
    # Joined by a wrapped key, so that grouping by digest gets a shuffle of its own and the
    # join can be split at a very frequent text.
    key = F.struct("digest").alias("key")
    new = rows.select("*", key).join(answers.filter("group_size is null").select(key), "key")
    chosen = stored(answers.filter("group_size is not null").unionByName(winners(new)))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("text_key") == F.col("keep_key"))
    return rows.join(chosen, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        kept.alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )
