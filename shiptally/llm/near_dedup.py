"""Near-duplicate documents by order MinHash and banded alignment.

A document is the sequence of its five-word shingles, each labelled with how often it
has occurred before, so repetition counts. Each sketch takes the few shingles that are
smallest under a hash of its own and keeps them in text order; two documents share a
sketch when they agree on those shingles and on their order, which follows edit
similarity more closely than shared shingles alone.

Documents that share a sketch form a bucket. Its members are not paired with each other
but with two centres: the member that shares most sketches over all (an original has
more in common with its copies than they have among themselves) and one by lot, another
in each bucket. Each pair is then verified by aligning the two shingle sequences within
the band that a sufficient similarity allows.

That links most copies at little cost. Where a bucket still holds texts of several
groups, those outside its largest group are compared with all the others, block against
block. Shared shingles are counted for all pairs of two blocks at once, and only pairs
that share enough are aligned. Blocks give back which groups they join, never pairs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiptally.llm import words
from shiptally.llm.components import components
from shiptally.llm.storage import per_batch, stored

SHINGLE = 5
SKETCHES = 24
#: Shingles in a sketch.
ORDERED = 4
#: Texts and shingles in a block, on average.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 20
#: Up to so many texts, those that share a shingle are counted pair by pair.
_RARE = 32
_SEEDS = words.mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Labelled shingles of a text's word hashes; a shorter text is one shingle."""
    if not len(hashes):
        return hashes
    plain = words.windows(hashes, min(SHINGLE, len(hashes)))
    order = np.argsort(plain, kind="stable")
    ranked = plain[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    if new.all():
        return plain
    at = np.arange(len(plain))
    before = np.empty(len(plain), dtype=np.uint64)
    before[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(before > 0, words.mix(plain + before), plain)


def sketches(labelled: np.ndarray) -> np.ndarray:
    """One hash for each sketch: its smallest shingles in text order."""
    out = np.empty(SKETCHES, dtype=np.uint64)
    few = min(ORDERED, len(labelled))
    lot = max(1, (1 << 18) // len(labelled))
    for lo in range(0, SKETCHES, lot):
        rank = (labelled ^ _SEEDS[lo:lo + lot, None]) * np.uint64(0xD1342543DE82EF95)
        rank ^= rank >> np.uint64(32)
        at = np.sort(np.argpartition(rank, few - 1, axis=1)[:, :few], axis=1)
        key = _SEEDS[lo:lo + lot].copy()
        for i in range(few):
            key = words.mix(key + labelled[at[:, i]])
        out[lo:lo + lot] = key
    return out


def _sketch_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for block in words.blocks(batch.column(2)):
        h = block.hashes()
        sums = [words.prefix_sums(h, b) for b in words._BASES]
        whole = [words.span_hashes(s, block.first[:-1], block.first[1:], b).view(np.int64)
                 for s, b in zip(sums, words._BASES, strict=True)]
        sizes, keys = [], []
        for lo, hi in zip(block.first[:-1], block.first[1:], strict=True):
            own = shingles(h[lo:hi])
            sizes.append(len(own))
            keys.append(sketches(own).view(np.int64) if len(own) else None)
        kept = [c.slice(block.rows.start, len(sizes)) for c in batch.columns[:2]]
        yield pa.RecordBatch.from_arrays(
            [*kept, *map(pa.array, whole), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "text_key", "words_a", "words_b", "n_shingles", "keys"],
        )


def common_in_order(a: np.ndarray, b: np.ndarray, least: float) -> int:
    """Most labelled shingles that two sequences share in the same order, within the band
    that a similarity of ``least`` allows."""
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= (len(a) + len(b)) * (1 - least) / (1 + least)
    at_b = at_b[near][np.argsort(at_a[near])]
    if (at_b[1:] > at_b[:-1]).all():
        return len(at_b)
    ends: list[int] = []
    for x in at_b.tolist():
        i = bisect_left(ends, x)
        ends[i:i + 1] = [x]
    return len(ends)


def _similarity_rows(least: float):
    def hashes(text: pa.Scalar) -> np.ndarray:
        return shingles(next(words.blocks(pa.array([text.as_py()]))).hashes())

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        last, right, out = None, None, []
        for text_a, b, text_b in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3), strict=True):
            if b != last:
                last, right = b, hashes(text_b)
            left = hashes(text_a)
            common = common_in_order(left, right, least)
            out.append(common / max(1, len(left) + len(right) - common))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(out, pa.float64())], ["a", "b", "similarity"]
        )

    return rows


def shared_shingles(texts: list[np.ndarray]) -> np.ndarray:
    """How many labelled shingles each text has in common with each other one."""
    n = len(texts)
    out = np.zeros((n, n), dtype=np.float32)
    owner = np.repeat(np.arange(n), [len(t) for t in texts])
    value = np.concatenate(texts)
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    _, column, count = np.unique(value, return_inverse=True, return_counts=True)
    rare = count[column] <= _RARE
    who, what = owner[rare], column[rare]
    for step in range(1, min(_RARE, n)):
        pair = np.flatnonzero(what[step:] == what[:-step])
        if not len(pair):
            break
        out += np.bincount(who[pair] * n + who[pair + step], minlength=n * n).reshape(n, n)
    out += out.T
    who, what = owner[~rare], np.unique(column[~rare], return_inverse=True)[1]
    for lo in range(0, what[-1] + 1 if len(what) else 0, 4096):
        here = slice(*np.searchsorted(what, [lo, lo + 4096]))
        has = np.zeros((n, 4096), dtype=np.float32)
        has[who[here], what[here] - lo] = 1
        out += has @ has.T
    return out


def joined_groups(texts: list[np.ndarray], group: np.ndarray, block: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of groups that links between ``texts`` join, no more than it takes to connect them.

    Where the texts come from two blocks, only those of different blocks are compared.
    """
    size = np.array([len(t) for t in texts])
    common = shared_shingles(texts)
    enough = common >= least * (size[:, None] + size - common) - 1e-3
    if (block != block[0]).any():
        enough &= block[:, None] != block
    now, out = group.copy(), []
    for a in range(len(texts)):
        for b in np.flatnonzero(enough[a, :a] & (now[:a] != now[a])):
            if now[a] == now[b]:
                continue
            both = common_in_order(texts[a], texts[b], least)
            if both / (size[a] + size[b] - both) >= least:
                out.append((int(group[a]), int(group[b])))
                now[now == now[b]] = now[a]
    return out


def _join_rows(least: float):
    def rows(table: pa.Table) -> pa.Table:
        texts = []
        for block in words.blocks(table["text"]):
            h = block.hashes()
            texts += [shingles(h[lo:hi]) for lo, hi in zip(block.first[:-1], block.first[1:], strict=True)]
        found = joined_groups(texts, table["component"].to_numpy(), table["block"].to_numpy(), least)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return rows


def _joined_later(shared: DataFrame, groups: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Groups (a, b) that belong together by links within buckets.

    ``shared`` has id, n_shingles and bucket, ``groups`` the id and component of linked
    texts, ``texts`` id and text.
    """
    members = stored(
        shared.join(groups, "id", "left")
        .select("id", "n_shingles", "bucket", F.coalesce("component", "id").alias("component"))
    )
    parts = members.groupBy("bucket", "component").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("ids")
    )
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("size") / BLOCK_SHINGLES))
    loose = F.ceil(F.greatest((F.col("n") - F.col("main.n")) / BLOCK, (F.col("size") - F.col("main.size")) / BLOCK_SHINGLES))
    main = F.ceil(F.greatest(F.col("main.n") / BLOCK, F.col("main.size") / BLOCK_SHINGLES))
    # Two texts have met as centres. Of buckets with the same members one is enough.
    mixed = stored(
        parts.groupBy("bucket")
        .agg(F.max(F.struct("n", "component", "size")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"),
             F.sum("ids").alias("ids"), F.count("*").alias("parts"))
        .filter("parts > 1 and n > 2")
        .groupBy("n", "ids").agg(F.min(F.struct("bucket", "main", "size")).alias("one"))
        .select("n", "one.*")
        .select("bucket", F.col("main.component").alias("largest"), F.when(blocks == 1, 1).otherwise(loose).alias("loose"),
                F.when(blocks == 1, 0).otherwise(main).alias("main"))
    )
    # Blocks of the largest group come after the others and do not meet each other.
    settled = (F.col("component") == F.col("largest")) & (F.col("main") > 0)
    lot = F.xxhash64("id", F.lit(1))
    placed = members.join(mixed, "bucket").select(
        "id", "component", "bucket",
        F.when(settled, F.col("loose") + F.pmod(lot, F.greatest("main", F.lit(1)))).otherwise(F.pmod(lot, F.col("loose"))).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.when(settled, F.col("loose")).otherwise(F.col("loose") + F.col("main")) - 1)).alias("other"),
    )
    return (
        placed.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .join(texts, "id").select("bucket", "low", "high", "block", "component", "text")
        .groupBy("bucket", "low", "high").applyInArrow(_join_rows(least), "a long, b long")
    )


def _rows(documents: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"),
                            text.alias("text"))


def find_near_copies(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) with the group it belongs to.

    Two texts are near copies when the five-word shingles they share in the same order
    make up at least ``least`` of all their shingles; groups are what such pairs connect.
    Returns doc_id, group_id (smallest doc_id of the group), group_size, kept and text_key.

    Texts with the same words are one text, whatever white space separates them. Texts
    without words, null included, are copies of each other. A row that repeats a document
    counts, and all rows with the doc_id and text of the document that stays are flagged
    kept. A null doc_id sorts last. An empty table gives an empty result.
    """
    rows = _rows(documents)
    sketched = stored(per_batch(
        rows, _sketch_rows,
        "doc_id long, text_key long, words_a long, words_b long, n_shingles long, keys array<long>",
    ))
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    # A text goes by the hash of its words from here on.
    texts = stored(
        sketched.groupBy("words_a", "words_b")
        .agg(F.min(first).alias("one"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"),
             F.first("keys").alias("keys"))
        .select(F.xxhash64("words_a", "words_b").alias("id"), "words_a", "words_b", "one.doc_id", "one.text_key",
                "copies", "n_shingles", "keys")
    )
    members = texts.select("id", "n_shingles", F.posexplode("keys").alias("sketch", "key")).select(
        "id", "n_shingles", F.xxhash64("sketch", "key").alias("bucket")
    )
    buckets = stored(
        members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    )
    shared = stored(members.join(buckets, "bucket"))
    known = stored(shared.groupBy("id").agg(F.sum("n").alias("met")))
    centres = (
        shared.select(F.bitwise_not("id").alias("key"), "id", "n_shingles", "bucket")
        .join(known.select(F.bitwise_not("id").alias("key"), "met"), "key")
        .groupBy("bucket")
        .agg(F.max(F.struct("met", "id", "n_shingles")).alias("busiest"),
             F.min(F.struct(F.xxhash64("id", "bucket").alias("lot"), "id", "n_shingles")).alias("drawn"))
        .select("bucket", F.explode(F.array(
            F.struct("busiest.id", "busiest.n_shingles"), F.struct("drawn.id", "drawn.n_shingles"))).alias("centre"))
        .select(F.bitwise_not("bucket").alias("key"), F.col("centre.id").alias("b"), F.col("centre.n_shingles").alias("n_b"))
        .distinct()
    )
    pairs = stored(
        shared.select(F.bitwise_not("bucket").alias("key"), F.col("id").alias("a"), F.col("n_shingles").alias("n_a"))
        .join(stored(centres), "key")
        .filter((F.col("a") != F.col("b")) & (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * F.lit(least)))
        .select("a", "b").distinct()
    )
    needed = texts.join(known, "id", "left_semi").select("id", F.struct("doc_id", "text_key").alias("which"))
    compared = stored(
        rows.withColumn("which", F.struct("doc_id", "text_key")).join(needed, "which")
        .select("id", "text").dropDuplicates(["id"])
    )
    left = compared.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = compared.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    links = stored(
        per_batch(
            pairs.join(left, "a").join(right, "b").select("a", "text_a", "b", "text_b"),
            _similarity_rows(least), "a long, b long, similarity double",
        ).filter(F.col("similarity") >= least)
    )
    linked = stored(components(links))
    joined = components(stored(_joined_later(shared, linked, compared, least))).select(
        F.col("id").alias("component"), F.col("component").alias("whole")
    )
    grouped = (
        texts.join(linked, "id", "left").withColumn("component", F.coalesce("component", "id")).join(joined, "component", "left")
        .select("words_a", "words_b", "copies", "doc_id", "text_key", F.coalesce("whole", "component").alias("component"))
    )
    groups = grouped.groupBy("component").agg(F.min(first).alias("one"), F.sum("copies").alias("group_size")).select(
        "component", F.col("one.doc_id").alias("group_id"), F.col("one.text_key").alias("keep_key"), "group_size"
    )
    classes = stored(
        grouped.select("words_a", "words_b", F.bitwise_not("component").alias("key"))
        .join(groups.withColumn("key", F.bitwise_not("component")), "key").drop("key", "component")
    )
    kept = F.col("doc_id").eqNullSafe(F.col("group_id")) & (F.col("text_key") == F.col("keep_key"))
    return sketched.join(classes, ["words_a", "words_b"]).select(
        "doc_id", "group_id", "group_size", kept.alias("kept"), "text_key"
    )
