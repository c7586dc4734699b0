"""Line numbers of landed files that are read in several splits."""

from __future__ import annotations

import os

from partwright.sources.extracts import read_extract_files

# Made-up texts: blank lines at the ends, carriage returns, no last newline, nothing at all.
FILES = {
    "long.txt": "".join(f"line {i}" + "\tx" * (i % 30) + "\n" * (1 + i % 3) for i in range(900)) + "\n\n",
    "crlf.txt": "a\r\n\r\nb\r\r\n",
    "open.tsv": "été\n\tlast",
    "empty.txt": "",
}


def test_line_numbers_across_splits(spark, scratch):
    for name, text in FILES.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    expected = {(name, i + 1, line) for name, text in FILES.items() for i, line in enumerate(text.removesuffix("\n").split("\n")) if text}
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    try:
        for size in ("700", "5000", "100000000"):
            for key in keys:
                spark.conf.set(key, size)
            found = [tuple(r) for r in read_extract_files(spark, scratch, drop_cr=False).collect()]
            assert len(found) == len(expected) and set(found) == expected
        assert ("crlf.txt", 3, "b\r") in {tuple(r) for r in read_extract_files(spark, scratch).collect()}
    finally:
        for key in keys:
            spark.conf.unset(key)


def test_lines_stay_in_the_tasks_that_read_them(spark, scratch, capsys):
    with open(f"{scratch}/a.txt", "w", encoding="utf-8") as f:
        f.write(FILES["long.txt"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the files were large
    try:
        read_extract_files(spark, scratch).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
