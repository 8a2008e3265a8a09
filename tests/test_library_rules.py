"""Source-level guards: the library cuts lineage only with reliable checkpoints or
written tables, takes every path as an argument, and stands alone."""

import pathlib

import shiptally

ROOT = pathlib.Path(shiptally.__file__).parent
SOURCES = sorted(ROOT.rglob("*.py"))


def test_no_local_checkpoints():
    assert SOURCES
    for path in SOURCES:
        assert "localCheckpoint" not in path.read_text(), path


def test_no_fixed_data_folders():
    for path in SOURCES:
        text = path.read_text()
        assert "/root/" not in text and "testdata" not in text, path
