"""Text files that a table names are read in tasks."""

import os

from partwright.sources.folders import lines_of_files, listed_files


def test_lines_keep_their_bytes(spark, scratch):
    # Made-up contents: blank lines, a carriage return, no final newline, bytes that aren't UTF-8.
    contents = {"a b": b"x\n\ny\r\n", "c%+": b"\xff\xfe\nlast", "empty": b"", "blank": b"\n"}
    os.makedirs(f"{scratch}/d/k=1")
    for name, content in contents.items():
        with open(f"{scratch}/d/k=1/{name}", "wb") as f:
            f.write(content)
    lines = lines_of_files(listed_files(spark, f"{scratch}/d")).selectExpr("path", "n_bytes", "cast(value AS BINARY) AS value")
    got = sorted((os.path.basename(r.path), r.n_bytes, bytes(r.value)) for r in lines.collect())
    assert got == [("a b", 6, b""), ("a b", 6, b"x"), ("a b", 6, b"y\r"), ("blank", 1, b""), ("c%+", 7, b"last"), ("c%+", 7, b"\xff\xfe")]
