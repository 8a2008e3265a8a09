"""Intermediate tables, rows of Python stages and null-safe keys."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiptally.plans.workspace import checkpoint_root
from shiptally.session import ship_package

_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_dir(spark: SparkSession) -> str:
    """A new folder in the shared checkpoint folder, deleted when the session's JVM ends."""
    path = f"{checkpoint_root(spark)}/shiptally-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for the jobs inside."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def released_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs inside give back their shuffle files as soon as they end."""
    return configured(spark, {_RELEASE: "true"})


def stored(df: DataFrame, **options: str) -> DataFrame:
    """``df`` computed once and written as Parquet to shared storage.

    Later steps restart from the written table, also after an executor is lost, and
    Spark knows its real size when it plans joins. The shuffle files of the writing
    job are released at once. ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = scratch_dir(spark)
    with released_shuffles(spark):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def per_batch(
    df: DataFrame, fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``fn`` over the Arrow batches of ``df``, one at a time."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from fn(batch)

    return df.mapInArrow(run, schema)


def same(left: DataFrame, right: DataFrame, *keys: str) -> Column:
    """Join condition on equal keys, null equal to null."""
    return reduce(lambda a, b: a & b, (left[k].eqNullSafe(right[k]) for k in keys))


def text_key(text: str = "text") -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def chosen_documents(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose doc_id and text are in ``chosen`` (doc_id, text_key),
    with their columns. Rows that repeat both are given once."""
    name = f"key_{uuid.uuid4().hex}"
    picked = chosen.select(F.struct("doc_id", "text_key").alias(name))
    keyed = documents.withColumn(name, F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key")))
    return keyed.join(picked, name, "left_semi").dropDuplicates([name]).drop(name)
