"""Groups of near-equal embeddings by random-hyperplane hashing.

In each of several tables a vector's code says on which side of some random planes it
lies; vectors at a small angle often share a code. Those that share one are compared by
exact cosine. Identical vectors count as one until the end. More vectors get more planes, so
that buckets stay small, and more tables, so that as many links are found. A bucket of many vectors is
cut into blocks and compared block against block, so a task never holds more than two.
Bucket members leave a task as their numbers of links and one link each that keeps them
connected, never as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import acos, ceil, log, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiptally.llm.components import components
from shiptally.llm.storage import per_batch, stored
from shiptally.session import ship_package

#: Share of vector pairs just similar enough that may meet in no table.
MISSED = 0.003
BLOCK = 1024


def hash_sizes(vectors: int, least: float) -> tuple[int, int]:
    """Number of planes for so many vectors, and of tables for links of cosine ``least``."""
    planes = min(max(12, vectors.bit_length() - 2), 32)
    together = (1 - acos(least) / pi) ** planes
    return planes, ceil(log(MISSED) / log(1 - together))


@lru_cache(maxsize=4)
def _planes(size: int, seed: int, n: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).standard_normal((size, n))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def _code_rows(seed: int, planes: int, tables: int):
    """Codes of every vector: 32 bits for each table."""

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vectors = batch.column(batch.schema.get_field_index("embedding"))
        sizes = np.diff(vectors.offsets.to_numpy())
        codes = np.zeros((len(batch), tables), dtype="<u4")
        for size in np.unique(sizes):
            here = np.flatnonzero(sizes == size)
            side = _matrix(vectors.take(pa.array(here))) @ _planes(int(size), seed, planes * tables) > 0
            codes[here] = side.reshape(len(here), tables, planes) @ (1 << np.arange(planes))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary())], [*batch.schema.names, "codes"]
        )

    return rows


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A member of its group for each of n nodes linked by a[i] - b[i]."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(rows: dict[str, np.ndarray], least: float):
    """Linked rows of one bucket or pair of blocks: position, links, connected position."""
    x, codes, side = rows["vectors"], rows["codes"], rows["side"]
    cosine = x @ x.T
    a, b = np.nonzero(np.triu(cosine >= least, 1))
    # Two blocks meet to compare one with the other; each is compared in itself elsewhere.
    across = (side[a] != side[b]) | ~rows["crossed"]
    a, b = a[across], b[across]
    first = (codes[a] == codes[b]).argmax(axis=1) == rows["table"]
    links = np.zeros(len(x), dtype=np.int64)
    np.add.at(links, a[first], rows["copies"][b[first]])
    np.add.at(links, b[first], rows["copies"][a[first]])
    found = np.flatnonzero(links)
    return found, links[found], _roots(len(x), a[first], b[first])[found]


def _link_rows(least: float):
    """Links within buckets; a partition holds whole buckets, one after the other."""

    def bucket(batch: pa.Table) -> list:
        values = _matrix(batch["embedding"].combine_chunks())
        table, low, high = (batch[c][0].as_py() for c in ("table", "low", "high"))
        ids = batch["id"].to_numpy()
        at, links, root = _compare(
            {
                "vectors": values / np.linalg.norm(values, axis=1, keepdims=True),
                "codes": np.frombuffer(b"".join(batch["codes"].to_pylist()), "<u4").reshape(len(ids), -1),
                "copies": batch["copies"].to_numpy(), "side": batch["block"].to_numpy(),
                "crossed": np.bool_(low != high), "table": table,
            },
            least,
        )
        return [ids[at], links, ids[root]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, out = None, []

        def flush():
            parts = [np.concatenate(x) for x in zip(*out, strict=True)]
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(p) for p in parts], ["id", "links", "to"])

        for batch in batches:
            whole = pa.Table.from_batches([batch])
            rest = whole if rest is None else pa.concat_tables([rest, whole])
            key = rest["bucket"].to_numpy()
            edges = np.r_[0, np.flatnonzero(key[1:] != key[:-1]) + 1]
            for lo, hi in zip(edges[:-1], edges[1:], strict=True):
                out.append(bucket(rest.slice(lo, hi - lo)))
            rest = rest.slice(edges[-1])
            if out:
                yield flush()
        if rest is not None and len(rest):
            out.append(bucket(rest))
            yield flush()

    return run


def link_vectors(vectors: DataFrame, least: float = 0.93, seed: int = 0) -> DataFrame:
    """n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine is at least ``least``. A
    null label, and a vector that is null, empty, zero or holds a null or non-finite
    number, links with nothing, and so does a null vec_id. Vectors of different length do
    not link. A component is named by its smallest vec_id. Rows that repeat a vec_id
    count as vectors of their own. An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    numbers = F.transform("embedding", lambda v: v.cast("double") + F.lit(0.0))
    usable = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
        & F.exists("embedding", lambda v: v != 0)
    )
    asked = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(F.coalesce(usable, F.lit(False)), F.struct("label", numbers.alias("embedding"))).alias("vector"),
    )
    asked = stored(asked.withColumn("same", F.when(F.col("vector").isNotNull(), F.sha2(F.to_json("vector"), 256))))
    planes, tables = hash_sizes(asked.filter("same is not null").count(), least)
    distinct = stored(per_batch(
        asked.filter("same is not null").groupBy("same")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .select("same", "vec_id", "copies", F.xxhash64("vector.label").alias("label"), "vector.embedding"),
        _code_rows(seed, planes, tables),
        "same string, vec_id long, copies long, label long, embedding array<double>, codes binary",
    ).withColumn("id", F.monotonically_increasing_id()))

    code = F.substring("codes", F.col("table") * 4 + 1, F.lit(4))
    places = distinct.select("id", F.explode(F.sequence(F.lit(0), F.lit(tables - 1))).alias("table"), "codes", "label",
                             F.size("embedding").alias("length")).select(
        "id", "table", F.xxhash64("table", code, "label", "length").alias("place")
    )
    shared = stored(places.groupBy("place").agg(F.count("*").alias("n")).filter("n > 1"))
    n_blocks = F.ceil(F.col("n") / BLOCK)
    block = F.pmod(F.xxhash64("id"), F.col("n_blocks"))
    met = (
        places.join(shared, "place").withColumn("n_blocks", n_blocks).withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select("id", "table", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "place")
        .withColumn("bucket", F.xxhash64("place", "low", "high"))
    )
    found = stored(
        met.join(distinct.drop("same", "label", "vec_id"), "id")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_link_rows(least), "id long, links long, to long")
    )
    groups = components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    linked = stored(
        distinct.select("same", "id", "vec_id", "copies").join(totals, "id", "left").join(groups, "id", "left")
        .select("same", "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component"))
    )
    names = linked.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    classes = stored(linked.join(names, "component").select("same", "n_links", "component_id"))
    return asked.join(classes, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )
