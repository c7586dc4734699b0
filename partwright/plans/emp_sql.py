"""Expected-result SQL (DuckDB dialect) for the employee-extract jobs.

Each constant states a job's result in plain SQL over the input tables,
registered as views under their table names. The tests run both and
compare. The shared CTE below parses records the way the jobs do: one
trailing carriage return dropped, blank lines skipped, fields split on tab,
numeric and date fields converted after trimming spaces.
"""

RECORDS_CTE = r"""
WITH RECURSIVE lines AS (
  SELECT batch_id, line_no, regexp_replace(line, '\r$', '') AS record FROM emp_lines
), split AS (
  SELECT batch_id, line_no, record, string_split(record, chr(9)) AS f
  FROM lines WHERE record <> ''
), raw AS (
  SELECT batch_id, line_no, record, len(f) AS n_fields,
    coalesce(f[1], '') AS r_empno, coalesce(f[2], '') AS r_ename, coalesce(f[3], '') AS r_job,
    coalesce(f[4], '') AS r_mgr, coalesce(f[5], '') AS r_hiredate, coalesce(f[6], '') AS r_sal,
    coalesce(f[7], '') AS r_comm, coalesce(f[8], '') AS r_deptno
  FROM split
), typed AS (
  SELECT *,
    CASE WHEN r_empno <> '' THEN TRY_CAST(trim(r_empno) AS INTEGER) END AS empno,
    CASE WHEN r_ename <> '' THEN r_ename END AS ename,
    CASE WHEN r_job <> '' THEN r_job END AS job,
    CASE WHEN r_mgr <> '' THEN TRY_CAST(trim(r_mgr) AS INTEGER) END AS mgr,
    CASE WHEN r_hiredate <> '' THEN CAST(try_strptime(trim(r_hiredate), '%Y-%m-%d') AS DATE) END AS hiredate,
    CASE WHEN r_sal <> '' THEN TRY_CAST(trim(r_sal) AS DECIMAL(7,2)) END AS sal,
    CASE WHEN r_comm <> '' THEN TRY_CAST(trim(r_comm) AS DECIMAL(7,2)) END AS comm,
    CASE WHEN r_deptno <> '' THEN TRY_CAST(trim(r_deptno) AS INTEGER) END AS deptno,
    ((r_empno = '')::INT + (r_ename = '')::INT + (r_job = '')::INT + (r_mgr = '')::INT
     + (r_hiredate = '')::INT + (r_sal = '')::INT + (r_comm = '')::INT + (r_deptno = '')::INT) AS n_empty
  FROM raw
), checked AS (
  SELECT *,
    CASE
      WHEN n_fields <> 8 THEN 'field_count'
      WHEN r_empno = '' OR r_hiredate = '' OR r_deptno = '' THEN 'missing_key'
      WHEN (r_empno <> '' AND empno IS NULL) OR (r_mgr <> '' AND mgr IS NULL)
        OR (r_deptno <> '' AND deptno IS NULL) OR (r_sal <> '' AND sal IS NULL)
        OR (r_comm <> '' AND comm IS NULL) OR (r_hiredate <> '' AND hiredate IS NULL)
        THEN 'bad_value'
    END AS reason
  FROM typed
), valid AS (
  SELECT c.*, b.loaded_at, b.extracted_at FROM checked c JOIN emp_batches b USING (batch_id)
  WHERE reason IS NULL
), cur AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY empno ORDER BY loaded_at DESC, batch_id DESC, line_no DESC) = 1
), keyed AS (
  SELECT t.*, b.loaded_at, b.extracted_at FROM typed t JOIN emp_batches b USING (batch_id)
  WHERE deptno IS NOT NULL AND hiredate IS NOT NULL
), touch AS (
  SELECT batch_id, deptno, hiredate, any_value(loaded_at) AS loaded_at,
         any_value(extracted_at) AS extracted_at, count(*) AS n_lines
  FROM keyed GROUP BY batch_id, deptno, hiredate
)
"""

DELIMITED_PARSE = RECORDS_CTE + """
SELECT batch_id, line_no, empno, ename, job, mgr, hiredate, sal, comm, deptno,
       n_fields::INT AS n_fields, n_empty::INT AS n_empty, reason IS NULL AS is_valid
FROM checked
"""

QUARANTINED_LINES = RECORDS_CTE + """
SELECT batch_id, line_no, reason, record AS line FROM checked WHERE reason IS NOT NULL
"""

COMPLETE_TYPED_ROWS = RECORDS_CTE + """
SELECT batch_id, line_no, empno, ename, job, mgr, hiredate, sal, comm, deptno FROM typed
WHERE n_empty = 0 AND empno IS NOT NULL AND mgr IS NOT NULL AND hiredate IS NOT NULL
  AND sal IS NOT NULL AND comm IS NOT NULL AND deptno IS NOT NULL
"""

AUDIT_COUNTS_BY_BATCH = RECORDS_CTE + """
SELECT l.batch_id, count(*) AS n_lines, count_if(l.record = '') AS n_blank,
       count(*) - count_if(l.record = '') AS n_records,
       count_if(t.n_empty = 0) AS n_complete,
       count(*) - count_if(l.record = '') - count_if(t.n_empty = 0) AS n_incomplete,
       coalesce(sum(t.n_empty), 0)::BIGINT AS n_empty_cells
FROM lines l LEFT JOIN typed t USING (batch_id, line_no)
GROUP BY l.batch_id
"""

FIELD_GAP_PROFILE = RECORDS_CTE + """
SELECT p.position::INT AS position, p.field,
       count(*) AS n_records,
       count_if(v = '') AS n_empty,
       count_if(regexp_full_match(v, ' +')) AS n_spaces,
       count_if(v = 'NULL') AS n_null_word
FROM (
  SELECT 1 AS position, 'empno' AS field, r_empno AS v FROM raw UNION ALL
  SELECT 2, 'ename', r_ename FROM raw UNION ALL
  SELECT 3, 'job', r_job FROM raw UNION ALL
  SELECT 4, 'mgr', r_mgr FROM raw UNION ALL
  SELECT 5, 'hiredate', r_hiredate FROM raw UNION ALL
  SELECT 6, 'sal', r_sal FROM raw UNION ALL
  SELECT 7, 'comm', r_comm FROM raw UNION ALL
  SELECT 8, 'deptno', r_deptno FROM raw
) p
GROUP BY p.position, p.field
"""

DEPT_LINE_COUNTS = RECORDS_CTE + """
SELECT deptno, count(*) AS n_lines, count(DISTINCT batch_id) AS n_batches FROM typed GROUP BY deptno
"""

ORPHAN_DEPT_COUNTS = RECORDS_CTE + """
SELECT deptno, count(*) AS n_lines, count(DISTINCT batch_id) AS n_batches FROM typed
WHERE deptno IS NOT NULL AND deptno NOT IN (SELECT deptno FROM depts)
GROUP BY deptno
"""

JOB_TITLE_PROFILE = RECORDS_CTE + """
SELECT nullif(upper(trim(r_job)), '') AS job, count(*) AS n_lines,
       count(DISTINCT r_job) AS n_spellings,
       count(DISTINCT nullif(trim(r_empno), '')) AS n_employees
FROM raw GROUP BY 1
"""

PARTITION_SPELLING_CONFLICTS = RECORDS_CTE + """
SELECT deptno, hiredate, count(DISTINCT (r_deptno, r_hiredate)) AS n_spellings, count(*) AS n_lines
FROM typed WHERE deptno IS NOT NULL AND hiredate IS NOT NULL
GROUP BY deptno, hiredate HAVING count(DISTINCT (r_deptno, r_hiredate)) > 1
"""

DUPLICATE_LINES = RECORDS_CTE + """
SELECT record AS line, count(*) AS n_copies, count(DISTINCT batch_id) AS n_batches,
       arg_min(batch_id, (loaded_at, batch_id)) AS first_batch_id
FROM typed JOIN emp_batches USING (batch_id)
GROUP BY record HAVING count(*) >= 2
"""

REDELIVERED_BATCHES = RECORDS_CTE + """
, content AS (
  SELECT batch_id, list_sort(list(record)) AS recs, count(*) AS n_records FROM typed GROUP BY batch_id
), ordered AS (
  SELECT c.*, b.loaded_at,
         first_value(c.batch_id) OVER (PARTITION BY c.recs ORDER BY b.loaded_at, c.batch_id) AS original_batch_id
  FROM content c JOIN emp_batches b USING (batch_id)
)
SELECT batch_id, original_batch_id, n_records FROM ordered WHERE batch_id <> original_batch_id
"""

TOUCHED_PARTITIONS = RECORDS_CTE + """
SELECT batch_id, deptno, hiredate, n_lines FROM touch
"""

PARTITION_OWNERS = RECORDS_CTE + """
SELECT deptno, hiredate,
       arg_max(batch_id, (loaded_at, batch_id)) AS batch_id,
       max(loaded_at) AS loaded_at,
       arg_max(n_lines, (loaded_at, batch_id)) AS n_rows,
       count(*) AS n_replacements
FROM touch GROUP BY deptno, hiredate
"""

LATE_BATCHES = RECORDS_CTE + """
, hist AS (
  SELECT *, lag(extracted_at) OVER (PARTITION BY deptno, hiredate ORDER BY loaded_at, batch_id) AS prev_ex
  FROM touch
)
SELECT batch_id, extracted_at, loaded_at, count_if(prev_ex > extracted_at) AS n_regressed
FROM hist GROUP BY batch_id, extracted_at, loaded_at HAVING count_if(prev_ex > extracted_at) > 0
"""

PARTITION_DELETIONS = RECORDS_CTE + """
, hist AS (
  SELECT deptno, hiredate, batch_id,
         lag(batch_id) OVER (PARTITION BY deptno, hiredate ORDER BY loaded_at, batch_id) AS prev_batch_id
  FROM touch
), members AS (
  SELECT DISTINCT deptno, hiredate, batch_id, TRY_CAST(trim(r_empno) AS INTEGER) AS empno
  FROM keyed WHERE TRY_CAST(trim(r_empno) AS INTEGER) IS NOT NULL
)
SELECT h.deptno, h.hiredate, p.empno, h.batch_id, h.prev_batch_id
FROM hist h JOIN members p
  ON p.deptno = h.deptno AND p.hiredate = h.hiredate AND p.batch_id = h.prev_batch_id
WHERE NOT EXISTS (
  SELECT 1 FROM members m WHERE m.deptno = h.deptno AND m.hiredate = h.hiredate
    AND m.batch_id = h.batch_id AND m.empno = p.empno)
"""

RERUN_LOAD_ROWS = RECORDS_CTE + """
, owner AS (
  SELECT deptno, hiredate, arg_max(batch_id, (loaded_at, batch_id)) AS batch_id FROM touch GROUP BY 1, 2
)
SELECT k.deptno, k.hiredate, k.batch_id, k.line_no, k.record AS line
FROM keyed k JOIN owner o USING (deptno, hiredate, batch_id)
"""

EXTRACT_TIME_LOAD_ROWS = RECORDS_CTE + """
, owner AS (
  SELECT deptno, hiredate, arg_max(batch_id, (extracted_at, batch_id)) AS batch_id FROM touch GROUP BY 1, 2
)
SELECT k.deptno, k.hiredate, k.batch_id, k.line_no, k.record AS line
FROM keyed k JOIN owner o USING (deptno, hiredate, batch_id)
"""

CURRENT_BY_EMPNO = RECORDS_CTE + """
SELECT empno, ename, job, mgr, hiredate, sal, comm, deptno, batch_id, line_no FROM cur
"""

SALARY_CHANGES = RECORDS_CTE + """
, w AS (
  SELECT empno, batch_id, line_no, loaded_at, sal,
         lag(sal) OVER (PARTITION BY empno ORDER BY loaded_at, batch_id, line_no) AS old_sal,
         row_number() OVER (PARTITION BY empno ORDER BY loaded_at, batch_id, line_no) AS rn
  FROM valid
)
SELECT empno, batch_id, line_no, old_sal, sal AS new_sal, loaded_at FROM w
WHERE rn > 1 AND sal IS DISTINCT FROM old_sal
"""

SCD2_HISTORY = RECORDS_CTE + """
, w AS (
  SELECT *, row_number() OVER o AS rn,
    (ename, job, mgr, hiredate, sal, comm, deptno) AS v,
    lag((ename, job, mgr, hiredate, sal, comm, deptno)) OVER o AS pv
  FROM valid WINDOW o AS (PARTITION BY empno ORDER BY loaded_at, batch_id, line_no)
), starts AS (
  SELECT * FROM w WHERE rn = 1 OR v IS DISTINCT FROM pv
)
SELECT empno,
  row_number() OVER o2 :: INT AS version_no,
  ename, job, mgr, hiredate, sal, comm, deptno,
  loaded_at AS valid_from,
  lead(loaded_at) OVER o2 AS valid_to,
  lead(rn) OVER o2 IS NULL AS is_current
FROM starts WINDOW o2 AS (PARTITION BY empno ORDER BY loaded_at, batch_id, line_no)
"""

DEPT_ENRICHED_CURRENT = RECORDS_CTE + """
SELECT c.empno, c.ename, c.deptno, d.dname, d.loc FROM cur c LEFT JOIN depts d USING (deptno)
"""

MANAGER_NAMES = RECORDS_CTE + """
SELECT c.empno, c.ename, c.mgr, m.ename AS mgr_ename FROM cur c LEFT JOIN cur m ON m.empno = c.mgr
"""

DEPT_SALARY_SUMMARY = RECORDS_CTE + """
SELECT deptno, count(*) AS n_employees, sum(sal)::DECIMAL(17,2) AS total_sal,
       avg(sal)::DOUBLE AS avg_sal, max(sal) AS max_sal, count(comm) AS n_with_comm
FROM cur GROUP BY deptno
"""

MANAGEMENT_CHAIN = RECORDS_CTE + """
, links AS (
  SELECT c.empno, CASE WHEN m.empno IS NOT NULL THEN c.mgr END AS parent
  FROM cur c LEFT JOIN cur m ON m.empno = c.mgr
), walk AS (
  SELECT empno AS start, empno AS node, parent, 0 AS depth FROM links
  UNION ALL
  SELECT w.start, l.empno, l.parent, w.depth + 1 FROM walk w JOIN links l ON l.empno = w.parent
  WHERE w.depth < (SELECT count(*) FROM links)
), tops AS (
  SELECT start, node AS top_empno, depth FROM walk WHERE parent IS NULL
)
SELECT l.empno, t.top_empno, t.depth::INT AS depth, t.top_empno IS NULL AS reaches_cycle
FROM links l LEFT JOIN tops t ON t.start = l.empno
"""

REPORTS_ROLLUP = RECORDS_CTE + """
, links AS (
  SELECT c.empno, CASE WHEN m.empno IS NOT NULL THEN c.mgr END AS parent
  FROM cur c LEFT JOIN cur m ON m.empno = c.mgr
), walk AS (
  SELECT empno AS start, parent AS node, 1 AS depth FROM links WHERE parent IS NOT NULL
  UNION ALL
  SELECT w.start, l.parent, w.depth + 1 FROM walk w JOIN links l ON l.empno = w.node
  WHERE l.parent IS NOT NULL AND w.depth < (SELECT count(*) FROM links)
), reach AS (
  SELECT node, count(DISTINCT start) AS n_total FROM walk WHERE node <> start GROUP BY node
), direct AS (
  SELECT mgr AS empno, count(*) AS n_direct FROM cur WHERE mgr IS NOT NULL AND mgr <> empno GROUP BY mgr
)
SELECT c.empno, coalesce(d.n_direct, 0) AS n_direct, coalesce(r.n_total, 0) AS n_total
FROM cur c LEFT JOIN direct d USING (empno) LEFT JOIN reach r ON r.node = c.empno
"""

ROUTED_DEPT_FILES = RECORDS_CTE + """
SELECT deptno, count(*) AS n_lines, 1::BIGINT AS n_files FROM typed GROUP BY deptno
"""

FANOUT_DEPT_FILES = RECORDS_CTE + """
SELECT deptno, count(*) AS n_lines, (CASE WHEN deptno = 30 THEN 2 ELSE 1 END)::BIGINT AS n_files
FROM typed GROUP BY deptno
"""

SIZED_DEPT_FILES = RECORDS_CTE + """
SELECT deptno, count(*) AS n_lines, ceil(count(*) / 5000)::BIGINT AS n_files,
       least(count(*), 5000)::BIGINT AS max_file_lines
FROM typed GROUP BY deptno
"""

NESTED_LEAF_COUNTS = RECORDS_CTE + """
SELECT deptno, hiredate, count(*) AS n_lines FROM typed
WHERE deptno IS NOT NULL AND hiredate IS NOT NULL GROUP BY deptno, hiredate
"""

ROUTED_DEPT_30_LINES = RECORDS_CTE + """
SELECT 30 AS deptno, record AS line FROM typed WHERE deptno = 30
"""

LAST_FILE_ROUTED_ROWS = RECORDS_CTE + """
SELECT deptno, line_no, record AS line FROM typed
WHERE batch_id = (SELECT batch_id FROM emp_batches ORDER BY loaded_at DESC, batch_id DESC LIMIT 1)
"""

LANDED_FILE_LINES = r"""
SELECT b.file_name, l.line_no, regexp_replace(l.line, '\r$', '') AS line
FROM emp_lines l JOIN emp_batches b USING (batch_id)
"""

INGESTED_RECORDS = RECORDS_CTE + """
SELECT t.batch_id, t.line_no, t.record AS line, b.loaded_at FROM typed t JOIN emp_batches b USING (batch_id)
"""

HOURLY_AUDIT = RECORDS_CTE + """
, per_file AS (
  SELECT b.batch_id, date_trunc('hour', b.loaded_at) AS window_start,
         count(t.batch_id) AS n_records, count_if(t.n_empty = 0) AS n_complete,
         coalesce(sum(t.n_empty), 0) AS n_empty_cells
  FROM emp_batches b LEFT JOIN typed t USING (batch_id)
  WHERE b.batch_id IN (SELECT batch_id FROM emp_lines)
  GROUP BY b.batch_id, b.loaded_at
)
SELECT window_start, count(*) AS n_files, sum(n_records)::BIGINT AS n_records,
       sum(n_complete)::BIGINT AS n_complete, sum(n_empty_cells)::BIGINT AS n_empty_cells
FROM per_file GROUP BY window_start
"""

DAILY_DEPT_COUNTS = RECORDS_CTE + """
SELECT CAST(b.extracted_at AS DATE) AS day, t.deptno, count(*) AS n_lines
FROM typed t JOIN emp_batches b USING (batch_id) GROUP BY 1, 2
"""

FIRST_ARRIVALS = RECORDS_CTE + """
SELECT record AS line, arg_min(batch_id, (loaded_at, batch_id, line_no)) AS batch_id,
       arg_min(line_no, (loaded_at, batch_id, line_no)) AS line_no
FROM typed JOIN emp_batches USING (batch_id) GROUP BY record
"""

RECORDS_WITH_DEPT = RECORDS_CTE + """
SELECT t.batch_id, t.line_no, t.deptno, d.dname, d.loc, t.record AS line
FROM typed t JOIN depts d ON d.deptno = t.deptno
"""

WITHDRAWN_FILE = RECORDS_CTE + """
, file AS (
  SELECT batch_id FROM (SELECT batch_id, loaded_at FROM emp_batches ORDER BY loaded_at DESC, batch_id DESC LIMIT 2)
  ORDER BY loaded_at, batch_id LIMIT 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY deptno, hiredate ORDER BY loaded_at DESC, batch_id DESC) AS age FROM touch
)
SELECT now.deptno, now.hiredate, now.n_lines AS n_removed, old.batch_id AS restored_batch_id,
       coalesce(old.n_lines, 0) AS n_restored
FROM ranked now LEFT JOIN ranked old ON old.deptno = now.deptno AND old.hiredate = now.hiredate AND old.age = 2
WHERE now.age = 1 AND now.batch_id = (SELECT batch_id FROM file)
"""

LEFT_BEHIND_RECORDS = RECORDS_CTE + """
, held AS (
  SELECT k.* FROM keyed k JOIN (
    SELECT deptno, hiredate, arg_max(batch_id, (loaded_at, batch_id)) AS batch_id FROM touch GROUP BY 1, 2
  ) o USING (deptno, hiredate, batch_id)
), latest AS (
  SELECT empno, arg_max(batch_id, (loaded_at, batch_id)) AS latest_batch_id FROM held WHERE empno IS NOT NULL GROUP BY 1
)
SELECT batch_id, line_no, empno, deptno, hiredate, record AS line, latest_batch_id
FROM held JOIN latest USING (empno) WHERE batch_id <> latest_batch_id
"""

LOAD_RECONCILIATION = RECORDS_CTE + """
, owner AS (
  SELECT deptno, hiredate, arg_max(batch_id, (loaded_at, batch_id)) AS owner_id FROM touch GROUP BY 1, 2
), counts AS (
  SELECT batch_id, count(*) AS n_records, count_if(deptno IS NULL OR hiredate IS NULL) AS n_rejected,
         count_if(owner_id = batch_id) AS n_current
  FROM typed LEFT JOIN owner USING (deptno, hiredate) GROUP BY batch_id
)
SELECT batch_id, coalesce(n_records, 0) AS n_records, coalesce(n_rejected, 0) AS n_rejected,
       coalesce(n_current, 0) AS n_current, coalesce(n_records - n_rejected - n_current, 0) AS n_replaced
FROM emp_batches LEFT JOIN counts USING (batch_id)
"""

RECORDS_WITH_THEIR_FILE = RECORDS_CTE + """
SELECT batch_id, line_no, record AS line, file_name, loaded_at FROM typed LEFT JOIN emp_batches USING (batch_id)
"""

LOAD_CHANGES = RECORDS_CTE + """
, steps AS (
  SELECT *, lead(batch_id) OVER (PARTITION BY deptno, hiredate ORDER BY loaded_at, batch_id) AS next_id FROM touch
), changes AS (
  SELECT batch_id, deptno, hiredate, record AS line, 1 AS n FROM keyed
  UNION ALL
  SELECT s.next_id, k.deptno, k.hiredate, k.record, -1
  FROM keyed k JOIN steps s USING (deptno, hiredate, batch_id) WHERE s.next_id IS NOT NULL
)
SELECT batch_id, deptno, hiredate, line, sum(n)::BIGINT AS n_change FROM changes GROUP BY ALL HAVING sum(n) <> 0
"""

MONTHLY_WORKFORCE = RECORDS_CTE + """
, months AS (
  SELECT unnest(generate_series(date_trunc('month', min(loaded_at)), date_trunc('month', max(loaded_at)), INTERVAL 1 MONTH))::DATE AS month
  FROM emp_batches
), held AS (
  SELECT month, deptno, hiredate, arg_max(batch_id, (loaded_at, batch_id)) AS batch_id
  FROM touch JOIN months ON date_trunc('month', loaded_at) <= month GROUP BY ALL
), staff AS (
  SELECT month, empno, k.deptno, sal FROM keyed k JOIN held USING (deptno, hiredate, batch_id) WHERE empno IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY month, empno ORDER BY loaded_at DESC, batch_id DESC, line_no DESC) = 1
), before AS (
  SELECT (month + INTERVAL 1 MONTH)::DATE AS month, empno, deptno FROM staff
  WHERE month < (SELECT max(month) FROM months)
), changes AS (
  SELECT month, s.deptno, 1 AS n, s.sal, (b.empno IS NULL)::INT AS j, 0 AS l, coalesce(b.deptno <> s.deptno, false)::INT AS i, 0 AS o
  FROM staff s LEFT JOIN before b USING (month, empno)
  UNION ALL
  SELECT month, b.deptno, 0, NULL, 0, (s.empno IS NULL)::INT, 0, coalesce(b.deptno <> s.deptno, false)::INT
  FROM before b LEFT JOIN staff s USING (month, empno)
)
SELECT month, deptno, sum(n)::BIGINT AS n_employees, sum(sal) AS total_sal, sum(j)::BIGINT AS n_joined,
       sum(l)::BIGINT AS n_left, sum(i)::BIGINT AS n_moved_in, sum(o)::BIGINT AS n_moved_out
FROM changes GROUP BY ALL
"""
