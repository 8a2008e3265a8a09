"""Which tokens of one tokenizer stand for which tokens of another, counted over a corpus.

Both tokenizers cut the same bytes. A token of one and a token of the other are linked
where their bytes overlap, and places where both end cut a text into groups. How often a
pair of tokens is linked is counted over all documents, in a dense vector with one number
for each pair: a minimal perfect hash gives each distinct pair its place in the vector,
vectors of different parts of the corpus are summed in a tree, and the pair is kept beside
its count, so that a lookup can verify it. A second pass aligns the documents again and
looks their links up.

Both tokenizers end a token before a single space with a visible character behind it, so
the stretches between such places are aligned by themselves and remembered by each task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiptally.llm import bpe
from shiptally.llm.storage import per_batch, stored
from shiptally.llm.words import mix
from shiptally.session import ship_package

#: Distinct pairs whose counts make up one vector, on average.
VECTOR_PAIRS = 1 << 16
#: Vectors that one task adds up.
FAN = 16
#: Distinct pairs that a task holds for lookups, 40 bytes each. More of them take further passes.
HELD_PAIRS = 1 << 22
#: Stretches that a task remembers, about 400 bytes each.
HELD_STRETCHES = 300_000
#: Bytes of texts that a task aligns at once.
_AT_ONCE = 1 << 21

_CUT = re.compile(rb"(?<=[^ ])(?= [\x21-\x7e\xc3])")
_UNEVEN = re.compile(rb" (?![\x21-\x7e\xc3])")
#: Stretches that can stand between others without changing their tokens or their own.
_JOINS = re.compile(rb" [\x21-\x7e\xc3](.*[^ ])?", re.DOTALL)


class Aligner:
    """Two tokenizers and the stretches they have aligned.

    ``byte_level`` is the content of a byte-level BPE tokenizer's JSON file, ``pieces`` that
    of a sentencepiece model.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        spec = json.loads(byte_level)
        special = {t["id"] for t in spec["added_tokens"]}
        known = bpe.Vocabulary(byte_level)
        a = [known.decode(np.array([i], "<u4").tobytes()) for i in range(max({*spec["model"]["vocab"].values(), *special}) + 1)]
        ranks = {t: i for i, t in enumerate(a) if i not in special}
        self._a = tiktoken.Encoding("a", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self._cuts = not any(re.search("[^▁]▁", p) for p in names)
        self.n_b = len(b)
        self._b_bytes = np.array(b, dtype=object)
        self._a_sizes, self._b_sizes = (np.array([len(t) for t in x]) for x in (a, b))
        ids = [str(i).encode() for i in range(max(len(a), len(b)))]
        #: Each id as text, followed by what separates it from the next.
        self._written = np.array([[i + mark for i in ids] for mark in (b",", b"|", b";")], dtype=object)
        self._written_sizes = np.array([len(i) + 1 for i in ids])
        self.forget()

    def forget(self, write_groups: bool = True) -> None:
        self._write_groups = write_groups
        self._number: dict[bytes, int] = {}
        #: For each stretch, its groups as text, empty if they are not to be written.
        self.groups: list[bytes] = []
        #: For stretches learnt together: a row each of tokens of either kind, groups and links; and all links.
        self.learnt: list[tuple[np.ndarray, np.ndarray]] = []

    @property
    def full(self) -> bool:
        return len(self.groups) > HELD_STRETCHES

    def _learn(self, parts: list[bytes]) -> None:
        """``parts`` start with a space, which the second tokenizer adds to a text by itself."""
        data = b"".join(parts)
        text = data.decode()
        a = self._a.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        b = np.array(self._b.encode(text[1:]), dtype=np.int64)
        if b"".join(self._b_bytes[b].tolist()) != data:
            if len(parts) == 1:
                self._number[data] = -1
            else:
                self._learn(parts[:len(parts) // 2])
                self._learn(parts[len(parts) // 2:])
            return
        a_end, b_end = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        # Between two neighbouring ends of any token lies the overlap of exactly one pair.
        ends = np.union1d(a_end, b_end)
        in_a, in_b = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
        common = ends[(a_end[in_a] == ends) & (b_end[in_b] == ends)]
        stops = np.cumsum([len(p) for p in parts])
        counts = np.column_stack([np.searchsorted(x, stops, side="right") for x in (a_end, b_end, common, ends)])
        self._number.update(zip(parts, range(len(self.groups), len(self.groups) + len(parts)), strict=True))
        self.learnt.append((np.diff(counts, axis=0, prepend=0), a[in_a] << 32 | b[in_b]))
        if not self._write_groups:
            self.groups += [b""] * len(parts)
            return
        # Each group's first tokens, then its second ones.
        run = np.concatenate([2 * np.searchsorted(common, a_end), 2 * np.searchsorted(common, b_end) + 1])
        order = np.argsort(run, kind="stable")
        run, ids = run[order], np.concatenate([a, b])[order]
        mark = np.where(np.append(run[1:] == run[:-1], False), 0, 1 + run % 2)
        written = b"".join(self._written[mark, ids].tolist())
        to = np.cumsum(self._written_sizes[ids])[counts[:, 0] + counts[:, 1] - 1].tolist()
        self.groups += [written[lo:hi - 1] for lo, hi in zip([0, *to], to, strict=False)]

    def _parts(self, text: bytes) -> list[bytes]:
        if not text:
            return []
        if not self._cuts:
            return [b" " + text]
        if _UNEVEN.search(text) or text[:1] == b" ":
            return _CUT.split(b" " + text)
        return [b" " + word for word in text.split(b" ")]

    def stretches(self, texts: list[bytes]) -> list[list[int]]:
        """Numbers of each text's stretches; none if it is empty or a tokenizer changes it."""
        parts = [self._parts(text) for text in texts]
        new = set().union(*parts).difference(self._number)
        joined, size = [], 0
        for part in new:
            if not _JOINS.fullmatch(part):
                self._learn([part])
                continue
            joined.append(part)
            size += len(part)
            if size > _AT_ONCE:
                self._learn(joined)
                joined, size = [], 0
        if joined:
            self._learn(joined)
        number = self._number
        found = [[number[part] for part in own] for own in parts]
        return [[] if -1 in own else own for own in found]


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of a batch with their texts, about as long as a task aligns at once."""
    at, texts, size = 0, [], 0
    for i, value in enumerate(batch.column(0).cast(pa.large_binary())):
        texts.append(value.as_py() or b"")
        size += len(texts[-1])
        if size > _AT_ONCE or i == len(batch) - 1:
            yield batch.slice(at, len(texts)), texts
            at, texts, size = i + 1, [], 0


def _pair_rows(tokenizers):
    """Linked pairs of each task's texts and how often they are linked, as part, pair and n."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*tokenizers.value)
        aligner.forget(write_groups=False)
        part = TaskContext.get().partitionId()
        times = np.zeros(0, dtype=np.int64)

        def counted() -> Iterator[pa.RecordBatch]:
            if not aligner.learnt:
                return
            sizes, links = (np.concatenate(x) for x in zip(*aligner.learnt, strict=True))
            pairs, at = np.unique(links, return_inverse=True)
            n = np.bincount(at, weights=np.repeat(times, sizes[:, 3]), minlength=len(pairs)).astype(np.int64)
            aligner.forget(write_groups=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(pairs), part, dtype=np.int64)), pa.array(pairs), pa.array(n)], ["part", "pair", "n"]
            )

        for batch in batches:
            for _, texts in _slices(batch):
                seen = np.fromiter(chain.from_iterable(aligner.stretches(texts)), np.int64)
                more = np.bincount(seen, minlength=len(aligner.groups))
                more[:len(times)] += times
                times = more
                if aligner.full:
                    yield from counted()
                    times = times[:0]
        yield from counted()

    return rows


class PerfectHash:
    """A place below n for each of n distinct numbers, and some place for any other.

    Numbers that alone hit a bit of the first level take it; the others go on to the next
    level. A number's place is how many bits are set before its own. The places depend
    on the set of numbers alone, so whoever has the numbers can build the hash again.
    """

    def __init__(self, keys: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        placed = 0
        while len(keys):
            size = 2 * len(keys)
            bit = self._bit(keys, len(self._levels), size)
            hits = np.bincount(bit, minlength=size)
            alone = hits == 1
            self._levels.append((alone, (placed + np.cumsum(alone) - alone).astype(np.int32)))
            placed += int(alone.sum())
            keys = keys[hits[bit] > 1]

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        turn = np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))
        return (mix(keys.astype(np.uint64) + turn) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys), dtype=np.int64)
        left = np.arange(len(keys))
        for level, (alone, places) in enumerate(self._levels):
            bit = self._bit(keys[left], level, len(alone))
            hit = alone[bit]
            out[left[hit]] = places[bit[hit]]
            left = left[~hit]
        return out


#: Which vector has a pair's count: the remainder by this prime, then by the number of vectors.
_PRIME = 1_000_003
_VECTORS = "vector long, part long, pairs binary, counts binary"


def _vector_row(table: pa.Table, pairs: np.ndarray, counts: np.ndarray) -> pa.Table:
    row = table.slice(0, 1)
    return pa.table({"vector": row["vector"], "part": row["part"], "pairs": [pairs.tobytes()], "counts": [counts.tobytes()]})


def _place_pairs(table: pa.Table) -> pa.Table:
    pairs = table["pair"].to_numpy()
    out = np.empty_like(pairs)
    out[PerfectHash(pairs).places(pairs)] = pairs
    return pa.table({"vector": table["vector"].slice(0, 1), "pairs": [out.tobytes()]})


def _count_vector(counted: pa.Table, placed: pa.Table) -> pa.Table:
    pairs = np.frombuffer(placed["pairs"][0].as_py(), dtype=np.int64)
    counts = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(counts, PerfectHash(pairs).places(counted["pair"].to_numpy()), counted["n"].to_numpy())
    return _vector_row(placed, pairs, counts)


def _add_vectors(table: pa.Table) -> pa.Table:
    counts = sum(np.frombuffer(c.as_py(), dtype=np.int64) for c in table["counts"])
    return _vector_row(table, np.frombuffer(table["pairs"][0].as_py(), dtype=np.int64), counts)


def _highest(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for pairs, counts in zip(*batch.columns, strict=True):
        b = np.frombuffer(pairs.as_py(), dtype=np.int64) & 0xFFFFFFFF
        n = np.frombuffer(counts.as_py(), dtype=np.int64)
        order = np.lexsort((n, b))
        last = np.flatnonzero(np.append(np.diff(b[order]) != 0, len(b) > 0))
        yield pa.RecordBatch.from_arrays([pa.array(b[order][last]), pa.array(n[order][last])], ["b", "n"])


def _up(column: str) -> Column:
    return F.floor(F.col(column) / FAN).alias(column)


def count_vectors(counted: DataFrame) -> tuple[DataFrame, int]:
    """The sums of n over ``counted`` (part, pair, n) as vectors, each with the pairs that
    its numbers belong to, and how many vectors there are. Parts are summed in a tree."""
    counted = stored(counted)
    pairs = stored(counted.select("pair").distinct())
    n_vectors = -(-pairs.count() // VECTOR_PAIRS)
    if not n_vectors:
        return counted.sparkSession.createDataFrame([], _VECTORS), 0
    vector = (F.col("pair") % _PRIME % n_vectors).alias("vector")
    placed = stored(pairs.select(vector, "pair").groupBy("vector").applyInArrow(_place_pairs, "vector long, pairs binary"))
    parts = counted.agg(F.max("part")).first()[0] // FAN + 1
    copies = placed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    sums = stored(
        counted.select(vector, _up("part"), "pair", "n").groupBy("vector", "part")
        .cogroup(copies.groupBy("vector", "part")).applyInArrow(_count_vector, _VECTORS)
    )
    while parts > 1:
        sums = stored(sums.withColumn("part", _up("part")).groupBy("vector", "part").applyInArrow(_add_vectors, _VECTORS))
        parts = (parts - 1) // FAN + 1
    return sums, n_vectors


class Counts:
    """Looks up the counts of pairs in some of the vectors."""

    def __init__(self, n_vectors: int, vectors: dict[int, tuple[bytes, bytes]], highest: np.ndarray):
        self._n = n_vectors
        self._highest = highest
        self._vectors = {}
        for v, (pairs, counts) in vectors.items():
            keys = np.frombuffer(pairs, dtype=np.int64)
            self._vectors[v] = PerfectHash(keys), keys, np.frombuffer(counts, dtype=np.int64)

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count, 0 if these vectors don't have it, and whether no other pair
        of the same second token has a higher one."""
        out = np.zeros(len(pairs), dtype=np.int64)
        if self._vectors:
            vector = pairs % _PRIME % self._n
            order = np.argsort(vector, kind="stable")
            edges = np.searchsorted(vector[order], np.arange(self._n + 1))
            for v, (places, keys, counts) in self._vectors.items():
                own = order[edges[v]:edges[v + 1]]
                if len(own):
                    at = places.places(pairs[own])
                    out[own] = np.where(keys[at] == pairs[own], counts[at], 0)
        return out, (out > 0) & (out == self._highest[pairs & 0xFFFFFFFF])


_MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _looked_up(tokenizers, held, last: bool):
    """Adds what the ``held`` counts give to n_best and count_sum; the last pass also gives
    the other measures and the groups instead of the text."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*tokenizers.value)
        aligner.forget()
        counts = Counts(*held.value)
        known, n_learnt = np.zeros((0, 6), dtype=np.int64), 0
        for batch in batches:
            for part, texts in _slices(batch):
                stretches = aligner.stretches(texts)
                for sizes, links in aligner.learnt[n_learnt:]:
                    n, best = counts.find(links)
                    starts = np.cumsum(sizes[:, 3]) - sizes[:, 3]
                    known = np.vstack([known, np.hstack([sizes, np.add.reduceat(np.column_stack([best, n]), starts, axis=0)])])
                n_learnt = len(aligner.learnt)
                found = np.array([known[own].sum(axis=0) for own in stretches])
                found[:, 4] += part.column(1).to_numpy()
                found[:, 5] += part.column(2).to_numpy()
                columns = [pa.array(found[:, i]) for i in range(6)]
                if last:
                    groups = [b";".join([aligner.groups[n] for n in own]) for own in stretches]
                    columns = [*part.columns[3:], *columns, pa.array(groups, pa.binary()).cast(pa.string())]
                    names = [*part.schema.names[3:], *_MEASURES, "groups"]
                else:
                    columns, names = [part.column(0), *columns[4:], *part.columns[3:]], part.schema.names
                yield pa.RecordBatch.from_arrays(columns, names)
                if aligner.full:
                    aligner.forget()
                    known, n_learnt = known[:0], 0

    return rows


def align_tokens(documents: DataFrame, byte_level: str, pieces: str, *keep: str) -> DataFrame:
    """Columns ``keep`` of ``documents`` and how the two tokenizers' tokens of ``text`` align.

    ``byte_level`` is the JSON file of a byte-level BPE tokenizer (a) and ``pieces`` a
    sentencepiece model (b) that puts a space before the text; a gets the same space.
    Special tokens' texts are ordinary text. Returns

    - n_a, n_b, n_groups and n_links, the numbers of tokens, groups and links,
    - n_best, the links whose pair is linked most often of all pairs with the same b,
    - count_sum, the sum over the links of how often their pair is linked in ``documents``,
    - groups, the token ids as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that a tokenizer does not give back unchanged, has no
    tokens: zeros and an empty string. Repeated rows count each. An empty table gives
    an empty result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    files = []
    for path in (byte_level, pieces):
        with open(path, "rb") as f:
            files.append(f.read())
    tokenizers = spark.sparkContext.broadcast(tuple(files))
    n_b = Aligner(*files).n_b
    vectors, n_vectors = count_vectors(documents.select("text").mapInArrow(_pair_rows(tokenizers), "part long, pair long, n long"))
    highest = np.zeros(n_b, dtype=np.int64)
    # One row for each token of the second tokenizer.
    for r in per_batch(vectors.select("pairs", "counts"), _highest, "b long, n long").groupBy("b").agg(F.max("n").alias("n")).collect():
        highest[r["b"]] = r["n"]
    kept = documents.select(*keep)
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema.fields)
    done = documents.select("text", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"), *keep)
    step = HELD_PAIRS // VECTOR_PAIRS
    for low in range(0, max(1, n_vectors), step):
        own = vectors.filter((F.col("vector") >= low) & (F.col("vector") < low + step)).collect()
        held = spark.sparkContext.broadcast((n_vectors, {r["vector"]: (bytes(r["pairs"]), bytes(r["counts"])) for r in own}, highest))
        last = low + step >= n_vectors
        schema = fields + ", ".join(f"{m} long" for m in _MEASURES) + ", groups string"
        done = done.mapInArrow(_looked_up(tokenizers, held, last), schema if last else done.schema)
        if not last:
            done = stored(done)
    return done
