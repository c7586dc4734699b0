"""Management chains and report roll-ups checked against brute force."""

from __future__ import annotations

from partwright.operators import hierarchy as H

# Made-up manager links: a tree, a loop with a tail, a self-loop and a
# manager with no current record.
LINKS = {
    1: None, 2: 1, 3: 1, 4: 2, 5: 4,
    10: 11, 11: 12, 12: 10, 13: 12, 14: 13,
    20: 20, 21: 20,
    30: 999, 31: 30,
}


def _parent(e):
    m = LINKS[e]
    return m if m in LINKS else None


def _brute_chain(e):
    seen, node, depth = {e}, e, 0
    while _parent(node) is not None:
        node = _parent(node)
        if node in seen:
            return None, None, True
        seen.add(node)
        depth += 1
    return node, depth, False


def _brute_reports(y):
    total = set()
    for x in LINKS:
        node, steps = x, 0
        while _parent(node) is not None and steps <= len(LINKS):
            node = _parent(node)
            steps += 1
            if node == y and x != y:
                total.add(x)
    direct = sum(1 for x, m in LINKS.items() if m == y and x != y)
    return direct, len(total)


def _cur(spark):
    return spark.createDataFrame(list(LINKS.items()), "empno INT, mgr INT")


def test_management_chain(spark):
    got = {r["empno"]: (r["top_empno"], r["depth"], r["reaches_cycle"]) for r in H.management_chain(_cur(spark)).collect()}
    assert got == {e: _brute_chain(e) for e in LINKS}


def test_reports_rollup(spark):
    got = {r["empno"]: (r["n_direct"], r["n_total"]) for r in H.reports_rollup(_cur(spark)).collect()}
    assert got == {e: _brute_reports(e) for e in LINKS}


def test_a_long_chain_takes_logarithmic_passes(spark, monkeypatch):
    passes, stored = [], H.stored
    monkeypatch.setattr(H, "stored", lambda frame, name: passes.append(name) or stored(frame, name))
    n = 11_000
    cur = spark.range(n).selectExpr("CAST(id AS INT) AS empno", "CAST(IF(id = 0, NULL, id - 1) AS INT) AS mgr")
    chain = H.management_chain(cur)
    assert chain.filter("top_empno = 0 AND depth = empno AND NOT reaches_cycle").count() == n
    sizes = H.subtree_sizes(cur.selectExpr("empno", "mgr AS parent"))
    assert sizes.filter(f"size = {n} - empno").count() == n
    assert len(passes) < 35
