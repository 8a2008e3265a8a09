"""Register files read in byte ranges give the rows of whole files, wherever ranges end."""

import random

import pytest

from shiptally.sources.csv_ranges import decode_register_folder

HEADER = b"\xef\xbb\xbfRegion,CCD Quantity,Account Name\r\n"
# Fields made up to hold what can mislead a reader that starts in the middle.
FIELDS = ['"a ""b"", c"', '"two\nlines"', '"x\r\n\r\ny"', 'in"ch', '""', "", '"q"tail', "Énergie", '"' + "long " * 60 + '\n"', "7"]


def _files(seed):
    pick = random.Random(seed)
    ends = ["\n", "\r\n", "\n\n", "\r"]
    rows = "".join(",".join(pick.choices(FIELDS, k=pick.randint(1, 4))) + pick.choice(ends) for _ in range(400))
    return {
        "period=2025-01/mixed.csv": HEADER + rows.encode(),
        "period=2025-01/no last end.csv": HEADER + b'R,1,"A\nB"',
        "period=2025-02/empty.csv": b"",
        "period=2025-02/latin.csv": HEADER + b"R,1,A\n" * 100 + b"R,2,\xe9t\xe9\n",
        "period=2025-02/other.csv": b"Account,CCD Quantity\nA,1\n",
        "stray.csv": HEADER + b"R,1,A\n",
    }


def test_a_large_file_is_read_by_many_tasks(spark, tmp_path):
    (tmp_path / "big.csv").write_bytes(HEADER + b'R,1,"A\nB"\n' * 5000)
    (tmp_path / "copy.csv").write_bytes(HEADER + b'R,1,"A\nB"\n' * 5000)
    files, decoded = decode_register_folder(spark, str(tmp_path), 4096)
    assert decoded.where("line_no > 0 and account_text = 'A\nB'").count() == 10000
    assert len({r.digest for r in files.collect()}) == 1
