"""Register CSV files of any size, each read by many tasks.

Spark hands out byte ranges of the files as text lines. Whether a range starts inside a
quoted field depends on everything before it, so the files are read twice:

1. Every range is parsed both ways, as if it started outside and inside quotes. What is
   kept is how many records begin in it and whether its end is quoted: one short row for
   each range. Going through a file's ranges in order then gives how each one really starts
   and the number of its first record.
2. Every range is parsed again, now knowing its start. A record that crosses into the next
   range leaves as pieces of text, which are put together afterwards.

The result is that of :func:`shiptally.sources.csv_register.decode_register_files`, line
numbers included. The header must end in a file's first range. A quote that is never closed
takes the rest of its file, with a line break at the end.
"""

from __future__ import annotations

import csv
import hashlib
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiptally.operators.layouts import ACCOUNT, CCD_QUANTITY
from shiptally.plans.workspace import checkpointed
from shiptally.session import configured, ship_package
from shiptally.sources.files import period_of, relative_path

RANGE_BYTES = 32 << 20

_WAYS = "struct<records:bigint,quoted:boolean>"
_SCAN = f"file string, start bigint, digest string, error string, header array<string>, outside {_WAYS}, inside {_WAYS}"
_STARTS = (
    "file string, start bigint, quoted boolean, first_no bigint, header array<string>, digest string, error string, "
    "account_at int, quantity_at int"
)
_RECORDS = "file string, line_no bigint, account_text string, quantity_text string, start bigint, piece string"
_FLUSH_ROWS = 65536


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [c.split()[0] for c in schema.split(", ")]
    types = {"string": pa.string(), "bigint": pa.int64()}
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(v, types.get(c.split()[1])) for v, c in zip(columns, schema.split(", "), strict=True)], names
    )


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bytes]]:
    """Each range's columns and its bytes; a task gets the lines of a range in order."""
    now, lines = None, []
    for batch in batches:
        line = batch.column("line")
        rest = batch.drop_columns("line").to_pylist()
        for i, row in enumerate(rest):
            if now is None or (row["file"], row["start"]) != (now["file"], now["start"]):
                if lines:
                    yield now, b"\n".join(lines) + b"\n"
                now, lines = row, []
            lines.append(line[i].as_py())
    if lines:
        yield now, b"\n".join(lines) + b"\n"


def _parse(content: bytes, start: int, quoted: bool) -> Iterator[tuple[list[str], list[str], bool]]:
    """Records of a range with their lines, and whether each is still open at its end.
    In a range that starts ``quoted`` the first one is the rest of an earlier record."""
    csv.field_size_limit(sys.maxsize)
    text = content.decode("utf-8")
    lines = list(io.StringIO(text.removeprefix("﻿") if start == 0 else text, newline=""))
    ended = False

    def feed():
        nonlocal ended
        if quoted:
            yield '"' + lines[0]
        yield from lines[quoted:]
        ended = True

    reader, done = csv.reader(feed()), 0
    for record in reader:
        # The reader only meets the end within a record when that record is open.
        yield record, lines[done:reader.line_num], ended
        done = reader.line_num


def _scan_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for at, content in _ranges(batches):
        out = at | {"digest": hashlib.sha256(content).hexdigest(), "error": None, "header": None}
        out |= {"outside": {"records": 0, "quoted": False}, "inside": {"records": -1, "quoted": True}}
        try:
            for way, quoted in (("outside", False), ("inside", True)):
                for record, _, is_open in _parse(content, at["start"], quoted):
                    if way == "outside" and record and at["start"] == 0 and out["header"] is None:
                        out["header"] = record
                        out["error"] = "the header does not end in the first range" if is_open else None
                    out[way]["records"] += bool(record) or (way == "inside" and out[way]["records"] < 0)
                    out[way]["quoted"] = is_open
        except UnicodeDecodeError as exc:
            out["error"] = f"not UTF-8: {exc.reason}"
        yield pa.RecordBatch.from_pylist([out], schema=_SCAN_ARROW)


_WAYS_ARROW = pa.struct([("records", pa.int64()), ("quoted", pa.bool_())])
_SCAN_ARROW = pa.schema([
    ("file", pa.string()), ("start", pa.int64()), ("digest", pa.string()), ("error", pa.string()),
    ("header", pa.list_(pa.string())), ("outside", _WAYS_ARROW), ("inside", _WAYS_ARROW),
])
_STARTS_ARROW = pa.schema([
    ("file", pa.string()), ("start", pa.int64()), ("quoted", pa.bool_()), ("first_no", pa.int64()),
    ("header", pa.list_(pa.string())), ("digest", pa.string()), ("error", pa.string()),
    ("account_at", pa.int32()), ("quantity_at", pa.int32()),
])


def _start_rows(scanned: pa.Table) -> pa.Table:
    """How each range of one file starts. The first one also tells about the file."""
    ranges = sorted(scanned.to_pylist(), key=lambda r: r["start"])
    header = ranges[0]["header"] or []
    error = next((r["error"] for r in ranges if r["error"]), None)
    if not header and len(ranges) > 1:
        error = error or "the header does not end in the first range"
    digest = hashlib.sha256("".join(r["digest"] for r in ranges).encode()).hexdigest()
    places = [header.index(c) if c in header and not error else None for c in (ACCOUNT, CCD_QUANTITY)]
    out, quoted, number = [], False, 0
    for r in ranges:
        out.append({"file": r["file"], "start": r["start"], "quoted": quoted, "first_no": number,
                    "account_at": places[0], "quantity_at": places[1]})
        way = r["inside" if quoted else "outside"]
        quoted, number = way["quoted"], number + way["records"]
    out[0] |= {"header": [] if error else header, "digest": digest, "error": error}
    return pa.Table.from_pylist(out, schema=_STARTS_ARROW)


def _record_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = []
    for at, content in _ranges(batches):
        number, a, q = at["first_no"] - at["quoted"], at["account_at"], at["quantity_at"]
        rest = at["quoted"]
        for record, lines, is_open in _parse(content, at["start"], at["quoted"]):
            if rest or is_open:
                out.append((at["file"], number, None, None, at["start"], "".join(lines)))
            elif record:
                fields = (record[i] if i < len(record) else None for i in (a, q))
                out.append((at["file"], number, *fields, None, None))
            number += bool(record) or rest
            rest = False
            if len(out) >= _FLUSH_ROWS:
                yield _batch(out, _RECORDS)
                out = []
    if out:
        yield _batch(out, _RECORDS)


def _joined_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            record = next(csv.reader(io.StringIO("".join(p["piece"] for p in row["pieces"]), newline="")))
            fields = (record[i] if i < len(record) else None for i in (row["account_at"], row["quantity_at"]))
            out.append((row["file"], row["line_no"], *fields, None, None))
        if out:
            yield _batch(out, _RECORDS)


def decode_register_folder(
    spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Register files below ``root`` (``path, period, digest``) and their decoded rows.

    Equal digests mean equal files. Paths and periods are those of
    :func:`shiptally.sources.files.read_files`; like there, files of no bytes are left out.
    """
    ship_package(spark)
    here = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}
    file = F.col("_metadata.file_path").alias("file")
    path = relative_path("path", root)
    listed = spark.read.format("binaryFile").options(**here).load(root).select(
        file, path.alias("path"), period_of(path).alias("period")
    )
    lines = spark.read.options(**here, lineSep="\n").text(root).select(
        file, F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("line")
    )
    # With both settings equal, Spark cuts files at multiples of them, however many cores it has.
    same_ranges = dict.fromkeys(("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), str(range_bytes))
    with configured(spark, same_ranges):
        starts = checkpointed(
            lines.mapInArrow(_scan_rows, _SCAN).groupBy("file").applyInArrow(_start_rows, _STARTS)
        )
        readable = starts.where("account_at is not null and quantity_at is not null").drop("header", "digest", "error")
        # One short row for each range. A broadcast join leaves the lines in their order.
        found = checkpointed(
            lines.join(F.broadcast(readable), ["file", "start"]).mapInArrow(_record_rows, _RECORDS)
        )
    pieces = (
        found.where("piece is not null").groupBy("file", "line_no")
        .agg(F.array_sort(F.collect_list(F.struct("start", "piece"))).alias("pieces"))
        .join(readable.where("start = 0").select("file", "account_at", "quantity_at"), "file")
    )
    records = (
        found.where("piece is null").unionByName(pieces.mapInArrow(_joined_rows, _RECORDS))
        .where("line_no > 0").join(listed, "file")
        .select("path", "period", "line_no", F.lit(None).cast("array<string>").alias("header"),
                "account_text", "quantity_text", F.lit(None).cast("string").alias("error"))
    )
    files = checkpointed(listed.join(starts.where("start = 0"), "file"))
    nothing = F.lit(None).cast("string")
    heads = files.select(
        "path", "period", F.lit(0).cast("bigint").alias("line_no"),
        "header", nothing.alias("account_text"), nothing.alias("quantity_text"), "error",
    )
    return files.select("path", "period", "digest"), heads.unionByName(records)
