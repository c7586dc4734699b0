"""Jobs without an exact answer, checked against their error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from partwright.operators import model
from partwright.plans import emp, emp_sql, persons
from tests.helpers import sql_rows

RECORD_DEPTS = emp_sql.RECORDS_CTE + "SELECT deptno, count(*) FROM typed GROUP BY deptno"


def test_distinct_employees_within_bound(spark, tables_dir):
    exact = dict(sql_rows(tables_dir, emp_sql.RECORDS_CTE + """
        SELECT deptno, count(DISTINCT nullif(trim(r_empno), '')) FROM typed GROUP BY deptno"""))
    got = {r["deptno"]: r["approx_employees"] for r in emp.emp_dept_distinct_employees_approx(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 2), (k, n, got[k])


def test_skew_report_and_sample_bounds(spark, tables_dir):
    counts = dict(sql_rows(tables_dir, RECORD_DEPTS))
    rep = {r["deptno"]: r for r in emp.emp_dept_skew_report(spark, tables_dir).collect()}
    for k, n in counts.items():
        slack = 4 * math.sqrt(0.21 * n) + 1
        if k not in rep:
            assert 0.3 * n - slack <= 0
            continue
        assert abs(rep[k]["n_sampled"] - 0.3 * n) <= slack
        assert abs(rep[k]["est_lines"] - rep[k]["n_sampled"] / 0.3) < 1e-6
    top = max(r["n_sampled"] for r in rep.values())
    assert all(r["is_hot"] == (r["n_sampled"] == top) for r in rep.values())
    sample = emp.emp_row_sample(spark, tables_dir)
    n_all = sum(counts.values())
    assert abs(sample.count() - 0.3 * n_all) <= 4 * math.sqrt(0.21 * n_all) + 1
    assert sample.select("batch_id", "line_no").distinct().count() == sample.count()


def test_salary_quartiles_are_close_ranks(spark, tables_dir):
    sals = {}
    for dept, sal in sql_rows(tables_dir, emp_sql.RECORDS_CTE + "SELECT deptno, sal FROM cur WHERE sal IS NOT NULL"):
        sals.setdefault(dept, []).append(sal)
    got = {r["deptno"]: r for r in emp.emp_salary_quantiles_approx(spark, tables_dir).collect()}
    assert set(got) == set(sals)
    for dept, values in sals.items():
        values.sort()
        n = len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got[dept][col]) < 1e-6]
            assert ranks and min(abs(r - want) for r in ranks) <= 0.01 * n + 1, (dept, col)


def test_hot_ids_within_bound(spark, tables_dir):
    exact = dict(sql_rows(tables_dir, "SELECT id, count(*) FROM enrollments WHERE id IS NOT NULL GROUP BY id"))
    n = sum(exact.values())
    got = {r["id"]: r["approx_rows"] for r in persons.enrollment_hot_ids_approx(spark, tables_dir).collect()}
    assert {k for k, v in exact.items() if v > 0.01 * n} <= set(got)
    for k, v in got.items():
        assert exact[k] - 0.001 * n <= v <= exact[k] and exact[k] > 0.008 * n


def test_salary_model_takes_blank_jobs(spark):
    rows = [(i, " " if i == 3 else "CLERK", 10 + 10 * (i % 2), 1980 + i % 9, 100.0 + i) for i in range(40)]
    cur = spark.createDataFrame(rows, "empno int, job string, deptno int, year int, sal double").selectExpr("*", "make_date(year, 1, 1) AS hiredate")
    examples = model.salary_examples(cur)
    assert model.predict_salary(model.salary_model(examples), examples).count() == 40


def test_salary_model_quality(spark, tables_dir):
    pred = emp.emp_salary_model(spark, tables_dir)
    assert pred.filter(F.col("empno") % 5 != 0).count() == 0
    train_mean = sql_rows(tables_dir, emp_sql.RECORDS_CTE + """
        SELECT avg(sal) FROM cur WHERE sal > 0 AND job IS NOT NULL AND nullif(upper(trim(job)), '') IS NOT NULL
          AND empno % 5 <> 0""")[0][0]
    r = pred.agg(
        F.avg(F.abs(F.col("predicted_sal") - F.col("actual_sal")) / F.col("actual_sal")).alias("err"),
        F.avg(F.abs(F.lit(train_mean) - F.col("actual_sal")) / F.col("actual_sal")).alias("base"),
    ).first()
    assert r["err"] <= 0.30 and r["err"] <= 0.8 * r["base"]


def test_anomaly_scores_cover_current_employees(spark, tables_dir):
    scores = emp.emp_record_anomaly_scores(spark, tables_dir)
    n_current = len(sql_rows(tables_dir, emp_sql.CURRENT_BY_EMPNO))
    assert scores.count() == n_current == scores.select("empno").distinct().count()
    assert scores.filter(F.col("score").isNull() | F.isnan("score") | (F.col("score") < 0)).count() == 0
