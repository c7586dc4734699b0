"""Expected-result SQL (DuckDB dialect) for the small-file folder jobs.

The folder is described by ``frag_files`` and ``frag_lines``: a file's size
is the sum over its lines of (UTF-8 bytes + 1), minus one when its last line
lacks a newline.
"""

FILES_CTE = """
WITH lines AS (
  SELECT DISTINCT file_id, line_no, line FROM frag_lines
), sizes AS (
  SELECT file_id, count(*) AS n_lines, sum(strlen(line) + 1) AS body FROM lines GROUP BY file_id
), files AS (
  SELECT f.table_dir, f.part_path, f.file_name, f.file_id,
         coalesce(s.n_lines, 0) AS n_lines,
         (coalesce(s.body, 0) - CASE WHEN NOT f.final_newline AND s.n_lines > 0 THEN 1 ELSE 0 END)::BIGINT AS n_bytes
  FROM frag_files f LEFT JOIN sizes s USING (file_id)
)
"""

FILE_INVENTORY = FILES_CTE + "SELECT table_dir, part_path, file_name, n_bytes FROM files"

SMALL_FILES = FILES_CTE + "SELECT table_dir, part_path, file_name, n_bytes FROM files WHERE n_bytes < 450"

COMPACTION_PLAN = FILES_CTE + """
SELECT table_dir, part_path, count(*) AS n_files, count_if(n_bytes < 450) AS n_small,
       coalesce(sum(CASE WHEN n_bytes < 450 THEN n_bytes END), 0)::BIGINT AS small_bytes,
       count_if(n_bytes < 450) >= 2 AS selected,
       (CASE WHEN count_if(n_bytes < 450) >= 2
             THEN count(*) - count_if(n_bytes < 450) + least(4, count_if(n_bytes < 450))
             ELSE count(*) END)::BIGINT AS max_files_after
FROM files GROUP BY table_dir, part_path
"""

PARTITION_STATS = FILES_CTE + """
SELECT table_dir, part_path, count(*) AS n_files, count_if(n_bytes < 450) AS n_small,
       count_if(n_bytes = 0) AS n_empty, sum(n_bytes)::BIGINT AS total_bytes,
       coalesce(sum(CASE WHEN n_bytes < 450 THEN n_bytes END), 0)::BIGINT AS small_bytes,
       sum(n_lines)::BIGINT AS n_lines
FROM files GROUP BY table_dir, part_path
"""

PARTITION_LINES = FILES_CTE + """
SELECT f.file_name, l.line FROM files f JOIN lines l USING (file_id)
WHERE f.table_dir = '/warehouse/web_access' AND f.part_path = 'day=2024-06-02/minute=5'
"""

LINE_COPIES_BY_DIR = FILES_CTE + """
SELECT f.table_dir, f.part_path, l.line, count(*) AS n_copies
FROM files f JOIN lines l USING (file_id) GROUP BY 1, 2, 3
"""

COMPACTION_REPORT_ONE_FILE = FILES_CTE + """
SELECT table_dir, part_path, strftime(current_date, '%Y%m%d') AS run_day, count(*) AS n_before,
       (count(*) - count_if(n_bytes < 450) + 1)::BIGINT AS n_after,
       (count_if(n_bytes < 450) - 1)::BIGINT AS n_removed
FROM files GROUP BY table_dir, part_path HAVING count_if(n_bytes < 450) >= 2
"""
