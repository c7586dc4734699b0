"""Table jobs compared with their expected-result SQL on the smallest tables."""

from __future__ import annotations

import pytest

from partwright.plans import emp, emp_sql, loads, persons, persons_sql, routing
from tests.helpers import rows_of, sql_rows

CASES = [
    (emp.emp_completeness_audit, emp_sql.AUDIT_COUNTS_BY_BATCH),
    (emp.emp_complete_rows, emp_sql.COMPLETE_TYPED_ROWS),
    (emp.emp_delimited_parse, emp_sql.DELIMITED_PARSE),
    (emp.emp_parse_quarantine, emp_sql.QUARANTINED_LINES),
    (emp.emp_field_gap_profile, emp_sql.FIELD_GAP_PROFILE),
    (emp.emp_dept_counts, emp_sql.DEPT_LINE_COUNTS),
    (emp.emp_orphan_depts, emp_sql.ORPHAN_DEPT_COUNTS),
    (emp.emp_job_title_profile, emp_sql.JOB_TITLE_PROFILE),
    (emp.emp_partition_spelling_conflicts, emp_sql.PARTITION_SPELLING_CONFLICTS),
    (emp.emp_duplicate_lines, emp_sql.DUPLICATE_LINES),
    (emp.emp_redelivered_batches, emp_sql.REDELIVERED_BATCHES),
    (emp.emp_touched_partitions, emp_sql.TOUCHED_PARTITIONS),
    (emp.emp_partition_owner, emp_sql.PARTITION_OWNERS),
    (emp.emp_late_batches, emp_sql.LATE_BATCHES),
    (emp.emp_partition_deletions, emp_sql.PARTITION_DELETIONS),
    (emp.emp_salary_changes, emp_sql.SALARY_CHANGES),
    (emp.emp_scd2_history, emp_sql.SCD2_HISTORY),
    (emp.emp_current_by_empno, emp_sql.CURRENT_BY_EMPNO),
    (emp.emp_dept_enrich, emp_sql.DEPT_ENRICHED_CURRENT),
    (emp.emp_manager_names, emp_sql.MANAGER_NAMES),
    (emp.emp_dept_salary_summary, emp_sql.DEPT_SALARY_SUMMARY),
    (emp.emp_management_chain, emp_sql.MANAGEMENT_CHAIN),
    (emp.emp_reports_rollup, emp_sql.REPORTS_ROLLUP),
    (routing.emp_dept_routed_write, emp_sql.ROUTED_DEPT_FILES),
    (routing.emp_hot_dept_fanout_write, emp_sql.FANOUT_DEPT_FILES),
    (routing.emp_sized_routed_write, emp_sql.SIZED_DEPT_FILES),
    (routing.emp_routed_partition_read, emp_sql.ROUTED_DEPT_30_LINES),
    (routing.emp_full_overwrite, emp_sql.LAST_FILE_ROUTED_ROWS),
    (routing.emp_dept_hot_key_salted_join, emp_sql.RECORDS_WITH_DEPT),
    (loads.emp_load_withdraw_file, emp_sql.WITHDRAWN_FILE),
    (loads.emp_moved_employee_cleanup, emp_sql.LEFT_BEHIND_RECORDS),
    (loads.emp_load_reconciliation, emp_sql.LOAD_RECONCILIATION),
    (loads.emp_load_change_feed, emp_sql.LOAD_CHANGES),
    (loads.emp_workforce_monthly, emp_sql.MONTHLY_WORKFORCE),
    (persons.enrollment_clean_table, persons_sql.CLEAN_ENROLLMENTS),
    (persons.person_latest_name, persons_sql.LATEST_NAMES),
    (persons.person_duplicate_ids, persons_sql.DUPLICATE_IDS),
    (persons.person_school_lookup_join, persons_sql.LOOKUP_JOIN_ROWS),
    (persons.person_school_shuffle_join, persons_sql.PAIR_JOIN_ROWS),
    (persons.person_school_join_lines, persons_sql.PAIR_JOIN_LINES),
    (persons.person_school_normalized_key_join, persons_sql.NORMALIZED_LOOKUP_ROWS),
    (persons.person_school_unmatched, persons_sql.UNMATCHED_ENROLLMENTS),
    (persons.school_enrollment_counts, persons_sql.SCHOOL_COUNTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, job, sql):
    assert rows_of(job(spark, tables_dir)) == sql_rows(tables_dir, sql)
