"""Command line: run a whole comparison job and print the report folder.

    python -m shiptally files --registers DIR --invoices DIR --out DIR [--run-date YYYY-MM-DD]
    python -m shiptally tables --input DIR --out DIR [--run-date YYYY-MM-DD]
    python -m shiptally pair --register FILE --invoice FILE --out DIR [--run-date YYYY-MM-DD]

``files`` reads register CSV files and invoice workbooks from folders (the
billing period comes from a ``period=yyyy-MM`` folder in each path). ``tables``
reads the extracted tables ``register_rows``, ``invoice_sheets`` and
``invoice_lines`` stored as Parquet under one folder. Both write the two report
tables partitioned by period and the rejected inputs; ``files`` also writes one
report workbook per invoice workbook. ``pair`` compares one register CSV file with one
invoice workbook, in any folders, or says why it cannot. Spark settings come from the usual
``spark-submit`` options or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shiptally")
    sub = parser.add_subparsers(dest="job", required=True)
    f = sub.add_parser("files", help="compare invoice workbooks with register CSV files")
    f.add_argument("--registers", required=True)
    f.add_argument("--invoices", required=True)
    t = sub.add_parser("tables", help="compare extracted invoice sheets with register rows")
    t.add_argument("--input", required=True)
    one = sub.add_parser("pair", help="compare one invoice workbook with one register CSV file")
    one.add_argument("--register", required=True)
    one.add_argument("--invoice", required=True)
    for p in (f, t, one):
        p.add_argument("--out", required=True)
        p.add_argument("--run-date", default=dt.date.today().isoformat())
    for p in (f, t):
        p.add_argument(
            "--hot-key-rows",
            type=int,
            default=None,
            help="salt accounts with more invoice rows than this in a period "
            "(by default adaptive execution splits hot accounts)",
        )
        p.add_argument("--salt-buckets", type=int, default=32)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shiptally-{args.job}").getOrCreate()
    if args.job == "pair":
        from shiptally.operators.tables import ReconcileInputError
        from shiptally.plans.pairs import run_pair

        try:
            print(run_pair(spark, args.register, args.invoice, args.out, args.run_date))
        except ReconcileInputError as error:
            parser.exit(1, f"{error}\n")
        return
    options = {"hot_key_rows": args.hot_key_rows, "salt_buckets": args.salt_buckets}
    if args.job == "files":
        from shiptally.plans.files import run_files_job_on
        from shiptally.sources.csv_ranges import decode_register_folder
        from shiptally.sources.files import read_invoice_workbooks

        files, registers = decode_register_folder(spark, args.registers)
        base = run_files_job_on(
            files,
            read_invoice_workbooks(spark, args.invoices),
            args.out,
            args.run_date,
            registers,
            **options,
        )
    else:
        from shiptally.plans.extracted import run_extracted_job

        base = run_extracted_job(
            spark, args.input, out_dir=args.out, run_date=args.run_date, **options
        )
    print(base)


if __name__ == "__main__":
    main()
