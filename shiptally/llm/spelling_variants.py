"""Grouping of spelling variants by pivotal grams.

Two words are near when one inserted, deleted or replaced character turns one into the
other. Such an edit can break only one of two bigrams that do not overlap. Every word
therefore names two disjoint bigrams, its pivots, chosen among its rarest ones so that few
words share them; and every word is indexed by all of its rarest bigrams. Of two near
words, the one whose rarest bigrams end earlier in the order of rarity has a pivot that
the other is indexed by.

A shared pivot alone fits too many words. The edit lies on one side of it, so the other
side is equal and the pivot stands at the same distance from that end. Of the side with the
edit, one half is equal too. The index key holds all of these parts; candidates are then
verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiptally.llm.storage import per_batch, stored

RUN = "[A-Za-zÀ-ÿ]+"
#: Shorter words have too few bigrams to name two pivots.
LEAST_LENGTH = 5
_EDITS = 1
_GRAM = 2


class Rarity:
    """Bigrams from the rarest to the most frequent; equally frequent ones in code-point order."""

    def __init__(self, counts: dict[str, int]):
        ordered = sorted(counts, key=lambda g: (counts[g], g))
        self.rank = {gram: i for i, gram in enumerate(ordered)}
        self.counts = [counts[gram] for gram in ordered]

    def rare_grams(self, word: str) -> list[tuple[int, int]]:
        """(rank, position) of a word's rarest bigrams: enough of them that an edit cannot
        break all, and all that tie with the last."""
        grams = sorted((self.rank[word[i:i + _GRAM]], i) for i in range(len(word) - _GRAM + 1))
        return [g for g in grams if g[0] <= grams[_GRAM * _EDITS][0]]

    def pivots(self, grams: list[tuple[int, int]]) -> list[int]:
        """Positions of disjoint bigrams, one more than there may be edits, whose counts
        have the lowest sum."""
        ordered = sorted((at, rank) for rank, at in grams)
        # For each number of bigrams taken: the cheapest choice among the first j, as (sum, positions).
        best = [(0, ())] * (len(ordered) + 1)
        for _ in range(_EDITS + 1):
            longer = [None]
            for j, (at, rank) in enumerate(ordered):
                before = best[sum(p <= at - _GRAM for p, _ in ordered[:j])]
                choices = [longer[-1], before and (before[0] + self.counts[rank], (*before[1], at))]
                longer.append(min(filter(None, choices), default=None))
            best = longer
        return list(best[-1][1])


def list_words(documents: DataFrame) -> DataFrame:
    """doc_id and word for every run of letters in ``documents`` (doc_id, text).

    Only A to Z are folded to lower case. A null text has no words.
    """
    folded = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("doc_id", F.explode(F.regexp_extract_all(folded, F.lit(RUN), F.lit(0))).alias("word"))


def count_words(listed: DataFrame, least_count: int = 3) -> DataFrame:
    """word and n, its occurrences in ``listed`` (word), for words of at least five letters
    that occur ``least_count`` times."""
    counted = listed.filter(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    return counted.filter(F.col("n") >= least_count)


def _sides(word: str, at: int) -> Iterator[tuple[str, str, int]]:
    """The word read from either end, with how much of it up to the end of the bigram."""
    yield "<", word, at + _GRAM
    yield ">", word[::-1], len(word) - at


def index_keys(word: str, at: int) -> Iterator[str]:
    """For an edit behind the bigram, the parts of a word that stay: up to the middle of
    what follows the bigram, or all but the half before the middle."""
    for side, text, end in _sides(word, at):
        middle = end + (len(text) - end) // 2
        yield f"{side}{end} {text[:middle]}"
        yield f"{side}{end} {text[:end]} {text[middle:]}"


def search_keys(word: str, at: int) -> Iterator[str]:
    """The index keys that a near word can have which shares the bigram at ``at``."""
    for side, text, end in _sides(word, at):
        rest = len(text) - end
        for other in range(max(0, rest - _EDITS), rest + _EDITS + 1):
            half = other - other // 2
            yield f"{side}{end} {text[:end + other // 2]}"
            if half <= rest:
                yield f"{side}{end} {text[:end]} {text[len(text) - half:]}"


def _keyed(rarity: Rarity):
    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for lo in range(0, len(batch), 2000):
            part = batch.slice(lo, 2000)
            last, index, search = [], [], []
            for word in part.column(0).to_pylist():
                grams = rarity.rare_grams(word)
                last.append(grams[-1][0])
                index.append(list({k for _, at in grams for k in index_keys(word, at)}))
                search.append(list({k for at in rarity.pivots(grams) for k in search_keys(word, at)}))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(last, pa.int32()), pa.array(index), pa.array(search)],
                ["word", "n", "last", "index_keys", "search_keys"],
            )

    return rows


def near_words(words: DataFrame) -> DataFrame:
    """word, n, near and near_n for every word of ``words`` (word, n; each word once, of at
    least five letters) and every word near it."""
    gram = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(_GRAM)))
    # Letters are of Latin-1, so there are at most 90 * 90 bigrams.
    counts = words.select(F.explode(gram).alias("gram")).groupBy("gram").agg(F.count("*").alias("n")).collect()
    rarity = Rarity({r["gram"]: r["n"] for r in counts})
    keyed = per_batch(
        words.select("word", "n"), _keyed(rarity),
        "word string, n long, last int, index_keys array<string>, search_keys array<string>",
    )
    hashed = {c: F.transform(c, lambda k: F.xxhash64(k)) for c in ("index_keys", "search_keys")}
    keyed = stored(keyed.withColumns(hashed))
    asked = keyed.select(F.explode("search_keys").alias("key"), F.struct("word", "n", "last").alias("a"))
    known = keyed.select(F.explode("index_keys").alias("key"), F.struct("word", "n", "last").alias("b"))
    found = asked.join(known, "key").filter(
        "a.last <= b.last and abs(length(a.word) - length(b.word)) <= 1 and levenshtein(a.word, b.word, 1) = 1"
    )
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    pairs = found.select(F.explode(both).alias("pair")).select("pair.*")
    return pairs.select(
        F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")
    ).distinct()


def _ends(forms: DataFrame) -> DataFrame:
    """word and root, the last of the forms that follow from it, for ``forms`` (word, form).

    Each step doubles how far every word has followed; forms grow more frequent along the
    way, so there are no circles.
    """
    now = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not now.filter("moved").isEmpty():
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = stored(now.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ))
    return now.drop("moved")


def group_variants(words: DataFrame, times: float = 2.0) -> DataFrame:
    """Every word of ``words`` (word, n; each word once) with the spelling it varies.

    form is the near word with the largest n (ties: the first in code-point order), if that
    n is at least ``times`` the word's own, which must exceed 1; else null. root is reached
    by following forms to the last, and is the word itself where there is none. Also returns n,
    n_near (how many words are near) and form_n. An empty table gives an empty result.
    """
    words = stored(words.select("word", F.col("n").cast("long").alias("n")))
    nearest = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best")
    )
    nearest = nearest.withColumn("best", F.when(-F.col("best.n") >= times * F.col("n"), F.col("best")))
    nearest = stored(nearest.select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n")))
    roots = _ends(nearest.filter("form is not null"))
    return words.join(nearest, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
