"""Inputs that once lost rows or were refused."""

from __future__ import annotations

import os

import pytest
from meshwork.sources.text import read_edges_csv


def test_first_line_does_not_set_the_columns(spark, scratch):
    path = os.path.join(scratch, "edges.csv")
    with open(path, "w") as file:
        file.write("7\n1,2\n3,4,9\n5,\n")
    df = read_edges_csv(spark, path)
    assert [f.dataType.simpleString() for f in df.schema] == ["int", "int"]
    assert sorted(df.collect(), key=str) == [(1, 2), (3, 4), (5, None), (7, None)]


@pytest.mark.parametrize("values, kind", [
    (["1", "-2"], "int"), (["1", "3000000000"], "bigint"), (["1", "1.5"], "double"), (["1", " 2"], "string"), ([""], "string"),
])
def test_types_come_from_all_values(spark, scratch, values, kind):
    path = os.path.join(scratch, "edges.csv")
    with open(path, "w") as file:
        file.writelines(f"{v},1\n" for v in values)
    assert read_edges_csv(spark, path).schema["src"].dataType.simpleString() == kind
