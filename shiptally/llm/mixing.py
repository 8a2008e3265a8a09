"""Mixing sources to target weights by Pareto order sampling.

A source's target says how often each of its words is wanted on average. The whole part
of that number is certain: every document is taken so many times. For the rest, a document's
inclusion probability p grows with its size, such that the words expected from all of them
are those still wanted. Documents are ranked by their random odds u / (1 - u) divided by
their inclusion odds p / (1 - p), and taken from the lowest rank until the source's words
are used up; at most two more documents, picked by size, close the remaining gap. Long
documents are thus taken once more more often than short ones, and those without words
never. Random numbers come from the doc_id, so reruns agree.

The cut in the ranking is found from sums over rank bins, then within one bin, so a
source of any size is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiptally.llm.storage import same, stored

RANK_BINS = 1 << 12


def word_count(text: Column) -> Column:
    """Number of ``[^\\x20\\x09-\\x0D]+`` in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """``sources`` with column weight: the weights in turn over the sources by code
    point, null last. One row per source passes one task."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    )


def targets(sources: DataFrame, most_copies: float = 3.0) -> DataFrame:
    """``sources`` (source, source_size, weight > 0) with column target.

    All words are shared out by weight. A target stops at ``most_copies`` times its
    source's size, and what is left over goes to the others by weight. That is one level
    of words per weight for every source below its limit; it is found over the sources
    in the order in which they reach their limits.
    """
    limit = F.col("source_size") * F.lit(float(most_copies))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - before) / F.sum("weight").over(
        by_limit.rowsBetween(0, Window.unboundedFollowing)
    )
    found = sources.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))
    return found.withColumn(
        "target", F.least(limit, F.coalesce(F.max(fits).over(everything), F.lit(0.0)) * F.col("weight"))
    ).drop("level")


def _ranked(drawn: DataFrame, shares: DataFrame) -> DataFrame:
    """Documents with their source's share, their rank in it and its bin.

    Ranks are binned by what they would be in odds if all documents of the source were of
    one size, which spreads them over all bins."""
    odds = F.col("rank") * F.col("source_odds")
    chance = F.col("size") * F.col("chance_per_word")
    inclusion_odds = F.when(chance < 1, chance / (1 - chance)).otherwise(float("inf"))
    return (
        drawn.join(shares, same(drawn, shares, "source")).drop(shares["source"])
        .withColumn("rank", F.col("random_odds") / F.nullif(inclusion_odds, F.lit(0.0)))
        .withColumn("bin", F.floor(odds / (1 + odds) * RANK_BINS))
        .withColumn("tie", F.coalesce("doc_id", F.lit(-(1 << 63))))
    )


def _by_source(shares: DataFrame, found: DataFrame) -> DataFrame:
    return shares.join(found, same(shares, found, "source"), "left").drop(found["source"])


def _before_cut() -> Column:
    at_cut = (F.col("rank") < F.col("last.rank")) | (
        (F.col("rank") == F.col("last.rank")) & (F.col("tie") <= F.col("last.tie"))
    )
    return F.coalesce((F.col("bin") < F.col("cut_bin")) | ((F.col("bin") == F.col("cut_bin")) & at_cut), F.lit(False))


def _drawn(seed: int) -> list[Column]:
    """doc_id, source and random odds of a document."""
    doc_id = F.col("doc_id").cast("long")
    u = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return [doc_id.alias("doc_id"), F.col("source").cast("string").alias("source"), (u / (1 - u)).alias("random_odds")]


def plan_mix(
    documents: DataFrame, weights: list[float], most_copies: int = 3, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """The documents with their random odds, and each source's target, certain copies
    and cut in the ranking."""
    drawn = stored(documents.select(*_drawn(seed), word_count(F.col("text")).alias("size")))
    squares = F.sum((F.col("size") * F.col("size")).cast("decimal(38,0)")).cast("double")
    sources = drawn.groupBy("source").agg(F.sum("size").alias("source_size"), squares.alias("squares"))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = stored(
        targets(cycling_weights(sources, weights), most_copies)
        .withColumn("whole", F.floor(copies))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("source_odds", (copies - F.col("whole")) / (1 - copies + F.col("whole")))
        .withColumn("chance_per_word", F.coalesce(F.col("rest") / F.nullif("squares", F.lit(0.0)), F.lit(0.0)))
        .drop("squares")
    )
    ranked = _ranked(drawn, shares).filter("source_odds > 0 and rank is not null")
    up_to = Window.partitionBy("source").orderBy("bin")
    cut_bins = (
        ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        .withColumn("before", F.sum("words").over(up_to) - F.col("words"))
        .filter("before <= rest and before + words > rest")
        .select("source", F.col("bin").alias("cut_bin"), "before")
    )
    shares = stored(_by_source(shares, cut_bins))
    in_order = Window.partitionBy("source").orderBy("rank", "tie")
    sums = F.col("before") + F.coalesce(F.sum("size").over(in_order), F.lit(0))
    cuts = (
        _ranked(drawn, shares).filter("bin = cut_bin").withColumn("sum", sums).filter("sum <= rest")
        .groupBy("source").agg(F.max(F.struct("rank", "tie")).alias("last"), F.max("sum").alias("sum"))
    )
    shares = stored(
        _by_source(shares, cuts).withColumn("gap", F.col("rest") - F.coalesce("sum", "before")).drop("sum", "before")
    )
    # The gap may be as large as the document at the cut: fill it with the largest that
    # fits, then with whichever brings the sum closest.
    for name, fits in (("filler", F.col("size") <= F.col("gap")), ("closing", F.lit(True))):
        off = F.abs(F.col("size") - F.col("gap"))
        found = (
            _ranked(drawn, shares).filter(~_extra(shares) & fits & (off < F.col("gap")))
            .groupBy("source").agg(F.min(F.struct(off.alias("off"), "rank", "tie", "size")).alias(name))
        )
        shares = stored(
            _by_source(shares, found).withColumn("gap", F.col("gap") - F.coalesce(f"{name}.size", F.lit(0)))
        )
    return drawn, shares


def _extra(shares: DataFrame) -> Column:
    """Whether a document is taken once more than its source's certain copies."""
    out = _before_cut()
    for name in {"filler", "closing"} & set(shares.columns):
        out |= F.coalesce((F.col("rank") == F.col(f"{name}.rank")) & (F.col("tie") == F.col(f"{name}.tie")), F.lit(False))
    return out


def with_copies(drawn: DataFrame, shares: DataFrame) -> DataFrame:
    """``drawn`` with its source's figures and column copies."""
    return _ranked(drawn, shares).withColumn("copies", F.col("whole") + _extra(shares).cast("long"))


def mix(documents: DataFrame, weights: list[float], most_copies: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each of ``documents`` (doc_id, source, text).

    Sources weigh ``weights`` in turn, by code point with null last, and share out the
    words of all documents; see :func:`targets`. Returns doc_id, size, source_size,
    target, taken (words), source and copies.

    A null text has no words. A null doc_id is a value like others. Rows that repeat a
    doc_id draw the same number, so they are taken together; where that happens at the
    cut, a source may differ from its target by their size. An empty table gives an
    empty result.
    """
    return with_copies(*plan_mix(documents, weights, most_copies, seed)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def draw_documents(documents: DataFrame, weights: list[float], most_copies: int = 3, seed: int = 0) -> DataFrame:
    """The mixed documents themselves: all columns, a row for each copy."""
    _, shares = plan_mix(documents, weights, most_copies, seed)
    rows = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"),
        *_drawn(seed), word_count(F.col("text")).alias("size"),
    )
    taken = with_copies(rows, shares).filter("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
