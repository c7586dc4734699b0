"""Record profiles: redelivered files and duplicate lines."""

from __future__ import annotations

import datetime as dt

from partwright.operators import profile as PR
from partwright.sources.extracts import to_records
from tests.helpers import batches_frame, lines_frame

D = dt.datetime
# Made-up files: 2 is 1 reordered, 3 has the same size but other counts,
# 4 repeats 1 later, 5 repeats 1 with a blank line and a CR ending added.
FILES = {1: ["a", "b", "a"], 2: ["b", "a", "a"], 3: ["a", "b", "b"], 4: ["a", "b", "a"],
         5: ["a", "", "b\r", "a"]}


def _frames(spark):
    rows = []
    for b, lines in FILES.items():
        for i, line in enumerate(lines, start=1):
            rows.append((b, i, line))
    batches = [(b, f"f{b}", D(2024, 1, b), D(2024, 2, b)) for b in FILES]
    return lines_frame(spark, rows), batches_frame(spark, batches)


def test_redelivered_batches(spark):
    lines, batches = _frames(spark)
    got = sorted(tuple(r) for r in PR.redelivered_batches(to_records(lines), batches).collect())
    assert got == [(2, 1, 3), (4, 1, 3), (5, 1, 3)]


def test_duplicate_lines_first_arrival(spark):
    lines, batches = _frames(spark)
    got = {r["line"]: (r["n_copies"], r["n_batches"], r["first_batch_id"])
           for r in PR.duplicate_lines(to_records(lines), batches).collect()}
    assert got == {"a": (9, 5, 1), "b": (6, 5, 1)}
