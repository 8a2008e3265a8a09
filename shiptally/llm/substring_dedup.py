"""Removal of long word sequences that occur more than once in a corpus.

Seed and extend. Each stretch of ``window`` consecutive words picks one seed, the
smallest hash among its ``seed`` word runs (winnowing), so equal stretches pick equal
seeds at equal places and only seeds that occur twice can lie in a repeat. Neighbouring
stretches with the same seed form a *reach*: the seed extended both ways as far as it
speaks for. Reaches that are equal as a whole are repeats over their full length.
For the others one reach of each kind is compared stretch by stretch, which finds
exactly how far each extends. Joined over a document these give its maximal repeats.

No pairs of documents are formed: a passage shared by n documents costs n rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiptally.llm import words
from shiptally.llm.storage import per_batch, same, stored

#: Bits of a reach's packed place: first stretch, seed offset in it, further stretches.
_OFFSET_BITS = 12
_MASK = (1 << _OFFSET_BITS) - 1


def _reaches(block: words.Block, window: int, seed: int):
    """(text number, place, seed hash, reach hash) of every reach in a block."""
    h = block.hashes()
    n = len(h) - window + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 4
    low = words.windows(h, seed)
    at = np.arange(len(low))
    size, wanted = 1, window - seed + 1
    while size < wanted:
        step = min(size, wanted - size)
        left = low[:-step] <= low[step:]
        low = np.where(left, low[:-step], low[step:])
        at = np.where(left, at[:-step], at[step:])
        size += step
    start = np.arange(n)
    text = np.searchsorted(block.first, start, side="right") - 1
    whole = start + window <= block.first[text + 1]
    turns = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(whole & np.r_[True, turns])
    last = np.flatnonzero(whole & np.r_[turns | ~whole[1:], True])
    sums = words.prefix_sums(h, words._BASES[1])
    offset = at[first] - first
    reach = words.span_hashes(sums, first, last + window, words._BASES[1])
    reach = words.mix(reach + offset.astype(np.uint64))
    place = ((first - block.first[text[first]]) << 2 * _OFFSET_BITS) | (offset << _OFFSET_BITS) | (last - first)
    return text[first], place, words.windows(h, seed)[at[first]].view(np.int64), reach.view(np.int64)


def _seed_rows(window: int, seed: int):
    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, keys = batch.column(0), batch.column(1)
        for block in words.blocks(batch.column(2)):
            text, place, anchor, reach = _reaches(block, window, seed)
            if len(text):
                row = pa.array(text + block.rows.start)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(row), keys.take(row), pa.array(place), pa.array(anchor), pa.array(reach)],
                    ["doc_id", "text_key", "place", "anchor", "reach"],
                )

    return rows


def _stretch_rows(window: int):
    """Each stretch of the listed reaches with its hash and number of occurrences."""

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, keys, lists = batch.column(0), batch.column(1), batch.column(3)
        for block in words.blocks(batch.column(2)):
            here = lists.slice(block.rows.start, block.rows.stop - block.rows.start)
            flat = here.flatten()
            if not len(flat):
                continue
            text = np.repeat(np.arange(len(here)), np.diff(here.offsets.to_numpy()))
            place = flat.field(0).to_numpy()
            copies = flat.field(1).to_numpy()
            count = (place & _MASK) + 1
            reach = np.repeat(np.arange(len(place)), count)
            within = np.arange(len(reach)) - np.repeat(np.cumsum(count) - count, count)
            start = (place >> 2 * _OFFSET_BITS)[reach] + within
            sums = words.prefix_sums(block.hashes(), words._BASES[1])
            begin = start + block.first[text[reach]]
            stretch = words.span_hashes(sums, begin, begin + window, words._BASES[1])
            row = pa.array(text[reach] + block.rows.start)
            yield pa.RecordBatch.from_arrays(
                [ids.take(row), keys.take(row), pa.array(start), pa.array(stretch.view(np.int64)),
                 pa.array(copies[reach])],
                ["doc_id", "text_key", "start", "stretch", "copies"],
            )

    return rows


def _cut_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Texts without the listed word ranges."""
    n_words, n_removed, kept_text, removed = [], [], [], []
    for text, ranges in zip(batch.column(2), batch.column(3).to_pylist(), strict=True):
        parts = (text.as_py() or "").encode().split()
        keep, spans, at = [], [], 0
        for start, end in sorted((r["start"], r["end"]) for r in ranges or []):
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([start, end])
        for start, end in spans:
            keep += parts[at:start]
            at = end
        keep += parts[at:]
        n_words.append(len(parts))
        n_removed.append(len(parts) - len(keep))
        kept_text.append(b" ".join(keep).decode())
        removed.append([{"start": a, "end": b} for a, b in spans])
    yield pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
         pa.array(kept_text, pa.string()),
         pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
        ["doc_id", "n_words", "n_removed", "kept_text", "removed"],
    )


def repeated_ranges(documents: DataFrame, window: int = 35, seed: int = 10) -> DataFrame:
    """Word ranges that lie in a repeat: doc_id, text_key, start, end.

    Ranges of one document may overlap.
    """
    if not 0 < seed <= window < _MASK:
        raise ValueError(f"needs 0 < seed <= window < {_MASK}")
    docs = _keyed(documents)
    seeds = per_batch(
        docs, _seed_rows(window, seed), "doc_id long, text_key long, place long, anchor long, reach long"
    )
    repeats = stored(
        seeds.groupBy("anchor")
        .agg(F.count("*").alias("n"), (F.min("reach") == F.max("reach")).alias("alike"))
        .filter("n > 1").select("anchor", "alike")
    )
    marked = stored(seeds.join(repeats, "anchor"))
    kinds = stored(
        marked.filter("not alike").groupBy("anchor", "reach")
        .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key", "place")).alias("one"))
    )
    whole = marked.filter("alike").select("doc_id", "text_key", "place").unionByName(
        marked.filter("not alike")
        .join(kinds.filter("copies > 1").select("anchor", "reach"), ["anchor", "reach"])
        .select("doc_id", "text_key", "place")
    )
    open_reaches = kinds.select("one.*", F.least("copies", F.lit(2)).alias("copies")).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("place", "copies")).alias("reaches")
    )
    stretches = stored(
        per_batch(
            docs.join(open_reaches, same(docs, open_reaches, "doc_id", "text_key"))
            .select(docs["doc_id"], docs["text_key"], "text", "reaches"),
            _stretch_rows(window),
            "doc_id long, text_key long, start long, stretch long, copies long",
        )
    )
    # The complement as join key gives both sides a shuffle of their own, which Spark
    # can split where one stretch is very frequent.
    again = stretches.groupBy("stretch").agg(F.sum("copies").alias("n")).filter("n > 1").select(
        F.bitwise_not("stretch").alias("key")
    )
    partly = stretches.filter("copies = 1").withColumn("key", F.bitwise_not("stretch")).join(again, "key")
    start = F.shiftright("place", 2 * _OFFSET_BITS)
    return whole.select(
        "doc_id", "text_key", start.alias("start"), (start + F.col("place").bitwiseAND(_MASK) + window).alias("end")
    ).unionByName(partly.select("doc_id", "text_key", "start", (F.col("start") + window).alias("end")))


def _keyed(documents: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_key"),
        text.alias("text"),
    )


def remove_repeats(documents: DataFrame, window: int = 35, seed: int = 10) -> DataFrame:
    """``documents`` (doc_id, text) without words that lie in a repeat.

    A stretch of ``window`` words repeats when the same words also start anywhere else,
    in the same document included; all of its occurrences are removed. Returns doc_id,
    n_words, n_removed, kept_text (words joined by one space) and removed (word ranges).

    A null text has no words. Texts under ``window`` words stay whole. Rows that repeat
    a document are occurrences of their own and get equal results; a null doc_id is
    kept. Other columns are ignored. An empty table gives an empty result.
    """
    docs = _keyed(documents)
    ranges = repeated_ranges(documents, window, seed).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges")
    )
    return per_batch(
        docs.join(ranges, same(docs, ranges, "doc_id", "text_key"), "left")
        .select(docs["doc_id"], docs["text_key"], "text", "ranges"),
        _cut_rows,
        "doc_id long, n_words long, n_removed long, kept_text string,"
        " removed array<struct<start:long,end:long>>",
    )
