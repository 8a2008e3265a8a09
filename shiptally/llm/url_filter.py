"""URL filter: host and path rules first, a character language model for the rest.

The rules judge part of the URLs, which then serve as examples. One smoothed Markov
model is counted over the characters of allowed examples and one over blocked ones. A
URL no rule fits is judged by its log-likelihood under the first less that under the
second, per character. The limit is the one that best separates a fifth of the examples,
which the models are not counted over.

Characters are folded to 32 symbols, so a model of order n has at most 32 ** (n + 1)
entries however many URLs there are.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiptally.llm.storage import stored

#: (host, path, verdict)
Rule = tuple[str, str, str]
SYMBOLS = 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SCORE_BINS = 1000
#: One in so many examples, by a hash of the URL, sets the limit instead of the models.
HELD_OUT = 5
#: URLs whose characters one task takes apart.
TASK_URLS = 5000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased and path; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; null without one."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for h, p, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        found = F.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def folded(url: Column) -> Column:
    """A URL over 32 symbols: letters in lower case, one digit, one mark for parameters."""
    lower = F.translate(url, _UPPER + "123456789=&#", _LOWER + "000000000???")
    return F.regexp_replace(lower, r"[^a-z0/.?\-]", "_")


def _grams(url: Column, order: int) -> Column:
    """Each character with the ``order`` characters before it."""
    padded = F.concat(F.lit("_" * order), folded(url))
    return F.regexp_extract_all(padded, F.lit(f"(?=(.{{{order + 1}}}))"), F.lit(1))


def character_model(examples: DataFrame, order: int = 3, smoothing: float = 2.0) -> DataFrame:
    """For each gram of ``examples`` (url, verdict or null) its log-likelihood ratio.

    The likelihood of a character after a context mixes its share there with its
    likelihood after the context without the first character, which weighs as
    ``smoothing`` observations; below the empty context all symbols are alike.
    """
    gram = (
        examples.filter(F.length("url") > 0)
        .select(F.explode(_grams(F.col("url"), order)).alias("gram"), "verdict")
        .groupBy("gram")
        .agg(*(F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in ("allow", "block")))
    )
    for k in range(order + 1):
        suffix = F.substr("gram", F.lit(order + 1 - k))
        for what, key in (("seen", suffix), ("context", F.substr(suffix, F.lit(1), F.lit(k)))):
            same_key = Window.partitionBy(key)
            gram = gram.withColumns({f"{v}_{what}_{k}": F.sum(v).over(same_key) for v in ("allow", "block")})

    def likelihood(verdict: str) -> Column:
        return reduce(
            lambda below, k: (F.col(f"{verdict}_seen_{k}") + smoothing * below)
            / (F.col(f"{verdict}_context_{k}") + smoothing),
            range(order + 1),
            F.lit(1.0 / SYMBOLS),
        )

    return gram.select("gram", (F.log(likelihood("allow")) - F.log(likelihood("block"))).alias("ratio"))


def _limit(scored: DataFrame) -> float:
    """The score that splits allowed from blocked rows with the smallest sum of both
    error shares; 0 where one kind is missing."""
    low, high = scored.filter("verdict is not null").agg(F.min("score"), F.max("score")).first()
    if low is None or low == high:
        return 0.0
    width = (high - low) / SCORE_BINS
    bins = (
        scored.filter("verdict is not null")
        .groupBy(F.least(F.floor((F.col("score") - low) / width), F.lit(SCORE_BINS - 1)).alias("bin"))
        .agg(*(F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in ("allow", "block")))
        .collect()
    )
    allow, block = sum(b["allow"] for b in bins), sum(b["block"] for b in bins)
    if not allow or not block:
        return 0.0
    best, lost, passed = (math.inf, 0.0), 0, block
    for b in sorted(bins, key=lambda b: b["bin"]):
        best = min(best, (lost / allow + passed / block, low + b["bin"] * width))
        lost, passed = lost + b["allow"], passed - b["block"]
    return best[1]


def judge_urls(pages: DataFrame, rules: list[Rule], order: int = 3) -> DataFrame:
    """Verdict, allow or block, for every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (null where no rule fits), verdict and score. A rule
    fits its host and all hosts below it where the path starts with the rule's; the
    longest wins. A null or empty URL has no characters and scores 0. Rows that repeat
    are judged alike. Without held-out examples of both kinds the limit is 0. An empty table gives
    an empty result.
    """
    if not 0 <= order <= 3:
        raise ValueError("order must be 0 to 3")
    host, path = host_and_path(F.col("url"))
    known = stored(
        pages.select(F.coalesce("url", F.lit("")).alias("url")).distinct()
        .withColumns({"verdict": matching_rule(host, path, rules)["verdict"], "id": F.monotonically_increasing_id()})
    )
    # Short rows that become long: spread by their number, not by their size in storage.
    spread = known.repartition(-(-known.count() // TASK_URLS) or 1, "id")
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    model = character_model(spread.withColumn("verdict", F.when(~held_out, F.col("verdict"))), order)
    grams = spread.filter(F.length("url") > 0).select("id", F.explode(_grams(F.col("url"), order)).alias("gram"))
    # At most 32 ** 4 short rows.
    scores = grams.join(F.broadcast(model), "gram").groupBy("id").agg(F.avg("ratio").alias("score"))
    scored = stored(known.join(scores, "id"))
    verdict = F.when(F.coalesce("score", F.lit(0.0)) >= _limit(scored.filter(held_out)), "allow").otherwise("block")
    asked = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (
        asked.join(scored.select("url", "score"), "url", "left")
        .select("page_id", host.alias("host"), path.alias("path"), "score")
        .select("page_id", "host", "path", rule["rule"].alias("rule"),
                F.coalesce(rule["verdict"], verdict).alias("verdict"), F.coalesce("score", F.lit(0.0)).alias("score"))
    )
