"""Lines of text folders keep their true numbers, however the files are divided among tasks."""

from __future__ import annotations

import os
import random

import pytest

from meshwork.sources import landed
from meshwork.sources.text import read_text_folder

FILES = {
    "a b+c%20.txt": b"\xef\xbb\xbffirst\r\nsecond\rthird\n\n last ",
    "deep/er/one.txt": b"\n",
    "deep/empty.txt": b"",
    "deep/mark.txt": b"x\n\xef\xbb\xbfy\n",
    "zürich.txt": "é, ü\n日本\n".encode(),
}


def plain(name, data):
    text = data.decode().removeprefix("﻿").replace("\r\n", "\n").replace("\r", "\n")
    lines = text.split("\n")
    return [(name, i, line) for i, line in enumerate(lines[:-1] if lines[-1] == "" else lines, 1)]


@pytest.mark.parametrize("split", [7, 64, 1000, 10**8])
def test_numbers_for_any_division(spark, tmp_path, split):
    rng = random.Random(2)
    files = dict(FILES)
    for name, end in (("long.txt", "\n"), ("windows.txt", "\r\n")):
        files[name] = "".join("x" * rng.choice([0, 1, 5, 60]) + str(i) + end for i in range(300)).encode()
    for name, data in files.items():
        os.makedirs(os.path.dirname(f"{tmp_path}/in/{name}"), exist_ok=True)
        with open(f"{tmp_path}/in/{name}", "wb") as file:
            file.write(data)
    size = max(split, sum(map(len, files.values())) // 200)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, size)
        rows = [tuple(r) for r in read_text_folder(spark, f"{tmp_path}/in").collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(rows) == sorted(x for name, data in files.items() for x in plain(name, data))


def test_parsers_take_the_lines(spark, tmp_path):
    os.makedirs(f"{tmp_path}/edges")
    with open(f"{tmp_path}/edges/one.csv", "w") as file:
        file.write("1,2\nx,3\n4,5,6\n")
    lines = read_text_folder(spark, str(tmp_path))
    parsed = landed.parse_edges(landed.lines_of(lines, landed.EDGES)).orderBy("line_no").collect()
    assert [(r["path"], r["line_no"], r["reason"] is None) for r in parsed] == [
        ("edges/one.csv", 1, True), ("edges/one.csv", 2, False), ("edges/one.csv", 3, True)
    ]
