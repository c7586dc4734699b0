"""Lines and the rows of their files in any order of arrival, with stops in between."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from partwright.streaming.late_files import FILE, LateFileTable

DAY = dt.datetime(2024, 5, 1)
LINES = "batch_id BIGINT, line_no INT, line STRING"


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_order_of_arrival_does_not_matter(spark, scratch, order):
    waves = [
        ([(1, 1, "a\r"), (1, 2, ""), (2, 1, "b"), (2, 1, "b"), (9, 1, "no row")], []),
        ([(1, 3, "c")], [(1, "one.txt", DAY), (3, "empty.txt", DAY)]),
        ([], [(2, "two.txt", DAY), (1, "one.txt", DAY)]),
    ]
    table = LateFileTable(spark, f"{scratch}/table")
    for i in order:
        for name, rows, columns in (("lines", waves[i][0], LINES), ("files", waves[i][1], f"batch_id BIGINT, {FILE}")):
            spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        lines = spark.readStream.schema(LINES).parquet(f"{scratch}/lines")
        files = spark.readStream.schema(f"batch_id BIGINT, {FILE}").parquet(f"{scratch}/files")
        table.start(lines, files, f"{scratch}/checkpoint").awaitTermination()
    assert sorted(map(tuple, table.read().collect()), key=str) == [
        (1, 1, "a", "one.txt", DAY), (1, 3, "c", "one.txt", DAY),
        (2, 1, "b", "two.txt", DAY), (2, 1, "b", "two.txt", DAY), (9, 1, "no row", None, None),
    ]


def test_a_repeated_micro_batch_changes_nothing(spark, scratch):
    table = LateFileTable(spark, f"{scratch}/table")
    arrived = f"{LINES}, {FILE}"
    first = spark.createDataFrame([(1, 1, "a", None, None), (2, 1, "b", None, None), (1, None, None, "one.txt", DAY)], arrived)
    second = spark.createDataFrame([(2, None, None, "two.txt", DAY), (2, 2, "c", None, None)], arrived)
    for epoch, rows in ((0, first), (0, first), (1, second), (1, second)):
        table._take(rows, epoch)
    assert sorted(r.line for r in table.read().collect()) == ["a", "b", "c"]
    assert table.read().where("file_name IS NULL").count() == 0
