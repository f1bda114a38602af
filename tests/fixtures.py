"""Small inputs built by the tests, with odd rows on purpose."""

from __future__ import annotations

EDGES_CLEAN = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 3), (4, 5)]

# Landed edge lines with damaged fields (made up for the tests).
EDGE_LINES_DIRTY = ["1,2", "1,2", "1,", "2,x", ",5", ",6", ",7", "3,4,9", "4"]

ADJACENCY_TEXT = """3,20
1,20,21
0,22
2,1,99
8,21
4,23
5
6,6
7
9
20,30
21,30,30
22
23
30,31
31,32
32,33
33,34
34,35
35,36
36,37
37
40,98"""

POINTS = [(0.0, 0.0), (0.0, 2.0), (5.0, 1.0), (10.0, 0.0), (10.0, 2.0)]
CENTROIDS = [(0.0, 1.0), (10.0, 1.0), (0.0, 1.0), (100.0, 100.0)]

MATRIX_LEFT = [(0, 0, 1.0), (0, 1, 2.0), (2, 0, 3.0), (2, 0, 1.0), (3, 5, 7.0), (10, 1, 0.5)]
MATRIX_RIGHT = [(0, 0, 4.0), (0, 1, 0.5), (1, 0, -2.0), (1, 1, 3.0)]


def adjacency_rows(text: str = ADJACENCY_TEXT) -> list[tuple]:
    rows = []
    for pos, line in enumerate(text.split("\n")):
        f = [int(x) for x in line.split(",")]
        rows.append((pos, f[0], f[1:]))
    return rows


def landed(spark, dataset: str, lines: list[str], path: str | None = None):
    p = path or f"{dataset}/part-0.txt"
    return spark.createDataFrame(
        [(p, i + 1, line) for i, line in enumerate(lines)], "path STRING, line_no BIGINT, line STRING"
    )
