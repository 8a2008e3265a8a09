"""Making the package importable on executors.

Stages that run Python (the per-file CSV and XLSX codecs) need ``shiptally`` on the
executors. :func:`ship_package` zips the installed package once per Spark context
and adds it with ``SparkContext.addPyFile``, which distributes it to every executor,
including ones that join later. When the package is already installed on the
workers this is harmless.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_lock = threading.Lock()
_shipped: set[str] = set()


def _package_zip() -> str:
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="shiptally-py-"), "shiptally.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, parent))
    return target


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    with _lock:
        if key in _shipped:
            return
        sc.addPyFile(_package_zip())
        _shipped.add(key)


def spread_files(files: DataFrame) -> DataFrame:
    """Files spread over at least as many partitions as the context has cores.

    A listing of many files is already split by Spark, but a table that stores
    file contents in few row groups arrives as one or two partitions, and every
    file would then be decoded by one task. Hash-partitioning on ``path`` is
    deterministic, so a retried task sees the same files.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= cores:
        return files
    return files.repartition(cores, "path")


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


def run_all(*actions):
    """Run independent Spark actions as concurrent jobs and return their results in
    order. Spark schedules jobs submitted from several threads side by side, so a
    short job does not wait for another's last tasks; the first failure is raised. The jobs
    keep the caller's local properties, so stopping a streaming query cancels its own.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark import inheritable_thread_target

    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [pool.submit(inheritable_thread_target(a)) for a in actions]
        return [f.result() for f in futures]
