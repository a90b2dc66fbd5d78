"""CSV folders, file trees and JSON files built in a temporary folder."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from featurelake.operators.features import BAR_COLUMNS
from featurelake.plans import bar_lake

LINE_A = ["SEGA", "AA1", "FUT", "10", "12", "9", "10", "5", "2", "2018-08-15", "08:00"]
LINE_B = [" SEGB", "", "OPT", "n/a", "2", "0", "0", "4", "-1", "2018-08-15", "08:01"]


def write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as f:
        f.write(text)


def csv_text(header, rows):
    return "\n".join([",".join(header)] + [",".join(r) for r in rows]) + "\n"


def test_lake_load_skips_empty_input(spark, tmp_dir):
    write(f"{tmp_dir}/src/h.csv", csv_text(BAR_COLUMNS, []))
    write(f"{tmp_dir}/lake/raw/keep.txt", "existing")
    out = bar_lake.bar_lake_load(spark, f"{tmp_dir}/src", f"{tmp_dir}/lake")
    assert out.count() == 0 and os.listdir(f"{tmp_dir}/lake/raw") == ["keep.txt"]


def make_tree(root, files):
    for path, (content, mtime) in files.items():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as f:
            f.write(content)
        os.utime(full, (mtime, mtime))
