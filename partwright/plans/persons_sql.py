"""Expected-result SQL (DuckDB dialect) for the person and enrollment jobs."""

LATEST_NAME_CTE = """
WITH latest AS (
  SELECT id, name, updated_at, count(*) OVER (PARTITION BY id) AS n_versions
  FROM persons
  QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC, (name IS NOT NULL) DESC, name DESC) = 1
)
"""

LATEST_NAMES = LATEST_NAME_CTE + "SELECT id, name, updated_at, n_versions FROM latest"

LOOKUP_JOIN_ROWS = LATEST_NAME_CTE + """
SELECT e.id, l.name, e.school FROM enrollments e JOIN latest l ON l.id = e.id
"""

PAIR_JOIN_ROWS = """
SELECT p.id, p.name, e.school FROM persons p JOIN enrollments e ON e.id = p.id
"""

PAIR_JOIN_LINES = """
SELECT concat(p.id, ',', coalesce(p.name, ''), ',', coalesce(e.school, '')) AS line
FROM persons p JOIN enrollments e ON e.id = p.id
"""

NORMALIZED_LOOKUP_ROWS = r"""
WITH norm_p AS (
  SELECT CASE WHEN t <> '' AND regexp_replace(t, '^0+', '') = '' THEN '0'
              ELSE regexp_replace(t, '^0+', '') END AS nid, name, updated_at
  FROM (SELECT regexp_replace(id, '^\s+|\s+$', '', 'g') AS t, name, updated_at FROM persons)
  WHERE t IS NOT NULL
), lookup AS (
  SELECT nid, name FROM norm_p
  QUALIFY row_number() OVER (
    PARTITION BY nid ORDER BY updated_at DESC, (name IS NOT NULL) DESC, name DESC) = 1
), norm_e AS (
  SELECT CASE WHEN t <> '' AND regexp_replace(t, '^0+', '') = '' THEN '0'
              ELSE regexp_replace(t, '^0+', '') END AS nid, raw_id, school
  FROM (SELECT regexp_replace(id, '^\s+|\s+$', '', 'g') AS t, id AS raw_id, school FROM enrollments)
)
SELECT e.nid AS id, e.raw_id, l.name, e.school FROM norm_e e JOIN lookup l ON l.nid = e.nid
"""

UNMATCHED_ENROLLMENTS = """
SELECT id, count(*) AS n_rows, count(DISTINCT school) AS n_schools
FROM enrollments e
WHERE NOT EXISTS (SELECT 1 FROM persons p WHERE p.id = e.id)
GROUP BY id
"""

SCHOOL_COUNTS = r"""
SELECT nullif(upper(regexp_replace(school, '^\s+|\s+$', '', 'g')), '') AS school,
       count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(DISTINCT CASE WHEN id IN (SELECT id FROM persons) THEN id END) AS n_matched_ids
FROM enrollments GROUP BY 1
"""

DUPLICATE_IDS = """
SELECT id, count(*) AS n_rows, count(DISTINCT name) AS n_names,
       count(*) - count(DISTINCT (name, updated_at)) AS n_exact_repeats,
       max(updated_at) AS last_updated_at
FROM persons GROUP BY id HAVING count(*) >= 2
"""

CLEAN_ENROLLMENTS = r"""
WITH rows AS (
  SELECT CASE WHEN t <> '' AND regexp_replace(t, '^0+', '') = '' THEN '0' ELSE regexp_replace(t, '^0+', '') END AS id,
         nullif(upper(regexp_replace(school, '^\s+|\s+$', '', 'g')), '') AS school, code
  FROM (SELECT regexp_replace(id, '^\s+|\s+$', '', 'g') AS t, school, code FROM enrollments)
), codes AS (
  SELECT school, code FROM rows WHERE school IS NOT NULL AND code IS NOT NULL GROUP BY school, code
  QUALIFY row_number() OVER (PARTITION BY school ORDER BY count(*) DESC, code) = 1
)
SELECT r.id, r.school, any_value(c.code) AS code, count(*) AS n_rows
FROM rows r LEFT JOIN codes c ON c.school = r.school WHERE r.id <> '' GROUP BY r.id, r.school
"""
