"""Removal of repeated runs of lines with a suffix array over line ids.

The corpus is a sequence of line ids, with an end after each document. Suffixes are
ranked by their first line, then by twice as many lines in each step: the rank of a
longer prefix follows from the ranks of its two halves. A rank is a place in a sorted,
range-partitioned table, equal for equal prefixes. Suffixes whose prefix occurs once drop
out on the way, so the steps work on repeats alone.

At the depth of the shortest run to remove, the suffixes of one rank are an interval of
the suffix array with a common prefix of at least that length. All but the first in each
interval start a later copy; longer repeats are chains of overlapping ones.

A shorter run counts as well when it has enough words: a long paragraph is often a single
line. Its intervals are those at the depth of its own length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiptally.llm import words
from shiptally.llm.storage import per_batch, same, stored


def _line_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Every line with a word in it, numbered within its text."""
    for block in words.blocks(batch.column(2)):
        if not len(block.starts):
            continue
        breaks = np.flatnonzero(block.data == 10)
        opens = np.union1d(np.r_[breaks + 1, block.text_at[:-1]], [])
        line = np.searchsorted(opens, block.starts, side="right") - 1
        line = line[np.r_[True, line[1:] != line[:-1]]].astype(np.int64)
        start = opens[line].astype(np.int64)
        text = np.searchsorted(block.text_at, start, side="right") - 1
        ends = np.r_[breaks, block.text_at[1:]]
        ends.sort()
        end = ends[np.searchsorted(ends, start, side="right")]
        sums = words.prefix_sums(words._BYTE_VALUES[block.data], words._BASES[1])
        ids = words.span_hashes(sums, start, end, words._BASES[1])
        number = np.arange(len(text)) - np.searchsorted(text, text)
        # Words of the text before the line and up to its end.
        before = np.searchsorted(block.starts, start) - block.first[text]
        until = np.searchsorted(block.starts, end) - block.first[text]
        row = pa.array(text + block.rows.start)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(row), batch.column(1).take(row), pa.array(number), pa.array(ids.view(np.int64)),
             pa.array(before), pa.array(until)],
            ["doc_id", "text_key", "line", "id", "before", "until"],
        )


def _ranked(suffixes: DataFrame, *key: str) -> DataFrame:
    """``suffixes`` with column rank in place of ``key``, without keys that occur once."""
    order = stored(suffixes.groupBy(*key).agg(F.count("*").alias("n")).filter("n > 1").select(*key))
    places = stored(
        order.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("rank", F.monotonically_increasing_id())
    )
    return stored(suffixes.join(places, list(key)).drop(*key))


def _all_but_first(suffixes: DataFrame, length: int) -> DataFrame:
    """doc_id, text_key, line and ``length`` of the suffixes that are not the first of their rank."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "line")
    first = stored(suffixes.groupBy("rank").agg(F.min(place).alias("first")))
    return suffixes.join(first, "rank").filter(place != F.col("first")).select(
        "doc_id", "text_key", "line", F.lit(length).cast("long").alias("length")
    )


def later_copies(lines: DataFrame, least_lines: int, least_words: int | None = None) -> DataFrame:
    """Where later copies of runs start, and their length: doc_id, text_key, line, length.

    Runs have ``least_lines`` lines, or fewer with ``least_words`` words or more. ``lines``
    has doc_id, text_key, line (numbered from 0 in a text), id, and the number of words of
    the text before the line and until its end.
    """
    suffixes = _ranked(lines, "id")
    shorter = []

    def note(runs: DataFrame, length: int) -> None:
        if least_words is not None and length < least_lines:
            shorter.append(_all_but_first(runs.filter(F.col("until") - F.col("before") >= least_words), length))

    note(suffixes, 1)
    depth = 1
    while depth < least_lines:
        last = min(depth, least_lines - depth)
        longer = suffixes
        # Lengths between two depths matter only for runs that count by their words.
        for step in range(1 if least_words is not None else last, last + 1):
            follower = suffixes.select(
                F.struct("doc_id", "text_key", F.col("line") - step).alias("at"), F.col("rank").alias("next_rank"), "until"
            )
            pairs = suffixes.drop("until").withColumn("at", F.struct("doc_id", "text_key", "line")).join(follower, "at").drop("at")
            longer = _ranked(stored(pairs.withColumnRenamed("rank", "first_rank")), "first_rank", "next_rank")
            note(longer, depth + step)
        suffixes = longer
        depth += last
    return reduce(DataFrame.unionByName, shorter, _all_but_first(suffixes, least_lines))


def _cut_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    n_lines, n_removed, kept = [], [], []
    for text, runs in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
        lines = (text.as_py() or "").split("\n")
        gone = {r["line"] + i for r in runs or () for i in range(r["length"])}
        number, keep = -1, []
        for line in lines:
            solid = bool(line.encode().strip(words.SPACES))
            number += solid
            if not (solid and number in gone):
                keep.append(line)
        n_lines.append(len(lines))
        n_removed.append(len(gone))
        kept.append("\n".join(keep))
    yield pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
        ["doc_id", "n_lines", "n_removed", "kept_text"],
    )


def remove_repeated_lines(documents: DataFrame, least_lines: int = 3, least_words: int | None = None) -> DataFrame:
    """``documents`` (doc_id, text) without later copies of runs of ``least_lines`` lines or more.

    With ``least_words``, later copies of shorter runs go too if they have that many words.
    The copy in the smallest doc_id, and there the earliest, stays, so every distinct line
    is still somewhere. Blank lines are passed over: they neither count in a run nor go.
    Returns doc_id, n_lines, n_removed and kept_text. A null text is empty; a null doc_id
    sorts last. Rows that repeat a document with the same text are one document and get
    equal results. An empty table gives an empty result.
    """
    if least_lines < 1:
        raise ValueError("least_lines must be at least 1")
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    lines = stored(per_batch(docs, _line_rows, "doc_id long, text_key long, line long, id long, before long, until long").distinct())
    runs = later_copies(lines, least_lines, least_words).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("line", "length")).alias("runs")
    )
    return per_batch(
        docs.join(runs, same(docs, runs, "doc_id", "text_key"), "left").select(docs["doc_id"], "text", "runs"),
        _cut_rows, "doc_id long, n_lines long, n_removed long, kept_text string",
    )
