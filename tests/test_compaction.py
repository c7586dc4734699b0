"""Small-file compaction: lines kept, large files untouched, stops recovered."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from partwright.operators import files as FS
from partwright.sinks import compaction
from partwright.sinks.compaction import Compactor, SizedCompactor
from partwright.sources.folders import file_inventory

# Made-up log lines; sizes chosen around the 450-byte threshold.
FILES = {
    "day=1/minute=5": {
        "part-00000-a.txt": b"",
        "part-00001-a.txt": b"a\nb\n",
        "part-00002-a.txt": b"a\n\nc",
        "part-00003-a.txt": b"x" * 448 + b"\n",
        "part-00004-a.txt": b"y" * 449 + b"\n",
        "part-00005-a.txt": b"z" * 450 + b"\n",
        "part-00006-a.txt": b"dup\ndup\n\xc3\xa9\n",
        "other.txt": b"ignored\n",
    },
    "day=1/minute=6": {
        "part-00000-b.txt": b"only one small\n",
        "part-00001-b.txt": b"q" * 600 + b"\n",
    },
    "day=2/minute=5": {
        "part-00000-c.txt": b"s1\n",
        "part-00001-c.txt": b"s2",
    },
}


def _build(root):
    for part, files in FILES.items():
        os.makedirs(os.path.join(root, part), exist_ok=True)
        for name, data in files.items():
            with open(os.path.join(root, part, name), "wb") as f:
                f.write(data)


def _lines_by_dir(root):
    out = Counter()
    for part in FILES:
        d = os.path.join(root, part)
        for name in os.listdir(d):
            if not name.startswith("part-"):
                continue
            data = open(os.path.join(d, name), "rb").read()
            if not data:
                continue
            body = data[:-1] if data.endswith(b"\n") else data
            for line in body.split(b"\n"):
                out[(part, line)] += 1
    return out


def _digests(root, min_size):
    out = {}
    for part in FILES:
        d = os.path.join(root, part)
        for name in os.listdir(d):
            p = os.path.join(d, name)
            if os.path.getsize(p) >= min_size:
                out[p] = hashlib.sha256(open(p, "rb").read()).hexdigest()
    return out


def test_inventory_and_plan(spark, scratch):
    _build(scratch)
    inv = file_inventory(spark, {"logs": scratch})
    sizes = {(r["part_path"], r["file_name"]): r["n_bytes"] for r in inv.collect()}
    want = {(p, n): len(b) for p, fs in FILES.items() for n, b in fs.items() if n.startswith("part-")}
    assert sizes == want
    plan = {r["part_path"]: (r["n_small"], r["selected"], r["max_files_after"]) for r in FS.compaction_plan(inv).collect()}
    assert plan == {"day=1/minute=5": (5, True, 6), "day=1/minute=6": (1, False, 2), "day=2/minute=5": (2, True, 2)}


def test_compaction_keeps_every_line(spark, scratch):
    _build(scratch)
    before, big = _lines_by_dir(scratch), _digests(scratch, 450)
    c = Compactor(spark, "logs", scratch)
    run = c.run()
    assert run is not None
    assert _lines_by_dir(scratch) == before
    after = _digests(scratch, 450)
    assert all(after.get(p) == d for p, d in big.items())
    report = {r["part_path"]: (r["n_before"], r["n_after"], r["n_removed"]) for r in c.report(run, "20250101").collect()}
    assert report == {"day=1/minute=5": (7, 3, 4), "day=2/minute=5": (2, 1, 1)}
    assert len(c.report(run).first()["run_day"]) == 8
    written = spark.read.parquet(os.path.join(scratch, "_compaction", run, "report"))
    assert written.count() == 2
    manifest = spark.read.parquet(os.path.join(scratch, "_compaction", run, "new_files"))
    assert manifest.count() == 2 and manifest.filter("dest_path LIKE '%/part-%'").count() == 2
    # A second run finds fewer than two small files per directory: nothing changes.
    assert c.run() is None
    assert _lines_by_dir(scratch) == before


def test_stop_at_each_step_is_recovered(spark, scratch):
    for step in ("planned", "staged", "verified", "half_published"):
        root = os.path.join(scratch, step)
        _build(root)
        before, big = _lines_by_dir(root), _digests(root, 450)
        c = Compactor(spark, "logs", root)
        run = c.new_run()
        c.plan(run)
        if step != "planned":
            c.stage(run)
        if step in ("verified", "half_published"):
            assert c.verify(run)
        if step == "half_published":
            assert not c.publish(run, limit=2)
        Compactor(spark, "logs", root).run()
        assert _lines_by_dir(root) == before, step
        after = _digests(root, 450)
        assert all(after.get(p) == d for p, d in big.items()), step


def test_unusual_names_and_empty_files(spark, scratch):
    """Directory names with characters that URLs encode, one with only empty files."""
    parts = ["k=a b", "k=50%", "k=a+b", "k=\u00e9\u4f60", "k=%20"]
    for part in parts:
        os.makedirs(f"{scratch}/{part}")
        for i, text in enumerate(("one\n", "two\n", "x" * 600 + "\n")):
            with open(f"{scratch}/{part}/part-{i}.txt", "w") as f:
                f.write(text)
    os.makedirs(f"{scratch}/k=empty")
    for i in range(3):
        open(f"{scratch}/k=empty/part-{i}.txt", "w").close()
    sizes = {(r["part_path"], r["file_name"]): r["n_bytes"] for r in file_inventory(spark, {"t": scratch}).collect()}
    assert len(sizes) == 18 and all(sizes[p, "part-2.txt"] == 601 for p in parts)
    compactor = Compactor(spark, "t", scratch)
    run = compactor.new_run()
    compactor.plan(run)
    compactor.stage(run)
    assert compactor.verify(run)
    assert compactor.recover() == [run]
    assert {d for d in os.listdir(scratch) if d.startswith("k=")} == {*parts, "k=empty"}
    for part in parts:
        names = [n for n in os.listdir(f"{scratch}/{part}") if n.startswith("part-")]
        text = "".join(sorted(open(f"{scratch}/{part}/{n}").read() for n in names))
        assert sorted(text.split()) == sorted(["one", "two", "x" * 600])
    assert len([n for n in os.listdir(f"{scratch}/k=empty") if n.startswith("part-")]) == 1
    report = {r["part_path"]: (r["n_before"], r["n_after"]) for r in spark.read.parquet(f"{scratch}/_compaction/{run}/report").collect()}
    assert report["k=empty"] == (3, 1) and report["k=a b"] == (3, 2)


def test_files_of_a_target_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(compaction, "SECTION_BYTES", 1500)  # directories in several sections
    root = f"{scratch}/sized"
    _build(root)
    many = os.path.join(root, "day=3/minute=1")
    os.makedirs(many)
    for i in range(90):
        with open(f"{many}/part-{i:05d}-d.txt", "wb") as f:
            f.write(b"\n".join(b"v%d" % i * (j * i % 40) for j in range(i % 4)))
    parts = [*FILES, "day=3/minute=1"]
    lines = lambda: Counter((d, line) for d in parts for n in os.listdir(f"{root}/{d}") if n.startswith("part-")
                            for line in open(f"{root}/{d}/{n}", "rb").read().removesuffix(b"\n").split(b"\n")
                            if os.path.getsize(f"{root}/{d}/{n}"))
    before, large = lines(), _digests(root, 450)
    compactor = SizedCompactor(spark, "logs", root, 2048)
    report = {r.part_path: r for r in compactor.merged_files(compactor.run()).collect()}
    assert lines() == before and large.items() <= _digests(root, 450).items()
    assert set(report) == {"day=1/minute=5", "day=2/minute=5", "day=3/minute=1"}
    for part, r in report.items():
        sizes = [os.path.getsize(f"{root}/{part}/{n}") for n in os.listdir(f"{root}/{part}") if n.startswith("part-run-")]
        assert (r.n_new, r.new_bytes, r.max_new_bytes) == (len(sizes), sum(sizes), max(sizes))
        assert max(sizes) <= 2048 and sum(x < 1024 for x in sizes) <= 1
    assert report["day=3/minute=1"].n_new > 1
    assert compactor.run() is None


def test_merged_copy_of_a_directory(spark, scratch):
    _build(scratch)
    part = "day=1/minute=5"
    compaction.write_merged(spark, scratch, part, f"{scratch}/copy", max_files=2)
    written = [n for n in os.listdir(f"{scratch}/copy") if n.startswith("part-")]
    copied = Counter(r.value for r in spark.read.option("lineSep", "\n").text(f"{scratch}/copy").collect())
    assert 1 <= len(written) <= 2
    assert copied == Counter({line.decode(): n for (d, line), n in _lines_by_dir(scratch).items() if d == part})


def test_originals_are_set_aside(spark, scratch):
    _build(scratch)
    small = {n: data for n, data in FILES["day=2/minute=5"].items()}
    compactor = Compactor(spark, "logs", scratch)
    aside = f"{scratch}/_compaction/{compactor.run()}/replaced/day=2/minute=5"
    assert {n: open(f"{aside}/{n}", "rb").read() for n in os.listdir(aside) if n.startswith("part-")} == small


def test_staged_files_keep_bytes_that_are_not_utf8_and_have_own_folders(spark, scratch):
    # Made-up lines; the second one is deliberately not UTF-8.
    os.makedirs(f"{scratch}/t/day=1")
    for name, data in {"part-1": b"a\n", "part-2": b"\xff\xfe\n", "part-3": b"\n"}.items():
        with open(f"{scratch}/t/day=1/{name}", "wb") as f:
            f.write(data)
    run = Compactor(spark, "t", f"{scratch}/t").run()
    state = f"{scratch}/t/_compaction/{run}/staged"
    assert all(os.path.isdir(f"{state}/{d}") for d in os.listdir(state))  # no marker of a write that reports to the driver
    lines = [line for n in os.listdir(f"{scratch}/t/day=1") if n.startswith("part-")
             for line in open(f"{scratch}/t/day=1/{n}", "rb").read().splitlines()]
    assert sorted(lines) == [b"", b"a", b"\xff\xfe"]
