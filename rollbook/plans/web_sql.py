"""DuckDB SQL stating what the web-log jobs return (see :mod:`sql_parts`)."""

from rollbook.plans.sql_parts import age_int, age_raw, age_shown, apply_ctes, matches

_PARSED = """
p AS (
  SELECT req_id, received_at, path, query, form, CASE
    WHEN path = '/' THEN CASE
      WHEN method = 'GET' THEN CASE WHEN coalesce(query['busca'], '') <> '' THEN 'search' ELSE 'list' END
      WHEN method = 'POST' THEN 'register' ELSE 'method_not_allowed' END
    WHEN regexp_full_match(path, '/editar/[0-9]+') THEN CASE
      WHEN method = 'GET' THEN 'view' WHEN method = 'POST' THEN 'edit' ELSE 'method_not_allowed' END
    WHEN regexp_full_match(path, '/remover/[0-9]+') THEN CASE
      WHEN method = 'GET' THEN 'remove' ELSE 'method_not_allowed' END
    ELSE 'no_route' END AS action
  FROM web_requests),
parsed AS (
  SELECT req_id, action,
    CASE WHEN action IN ('view', 'edit', 'remove')
         THEN TRY_CAST(regexp_extract(path, '^/(editar|remover)/([0-9]+)$', 2) AS BIGINT) END AS id,
    CASE WHEN action = 'search' THEN query['busca'] END AS term,
    CASE WHEN action IN ('register', 'edit') THEN form['nome'] END AS name,
    CASE WHEN action IN ('register', 'edit') THEN form['idade'] END AS age,
    CASE WHEN action IN ('register', 'edit') THEN form['turma'] END AS class_name
  FROM p)"""

PARSE_WEB_REQUESTS_SQL = f"WITH {_PARSED} SELECT req_id, action, id, term, name, age, class_name FROM parsed"

EXTRACT_FORM_FIELDS_SQL = """
SELECT req_id, form['nome'] AS name, form['idade'] AS age, form['turma'] AS class_name
FROM web_requests WHERE form IS NOT NULL"""

EDIT_FORM_VIEWS_SQL = f"""WITH {_PARSED}
SELECT x.req_id, x.id, r.id IS NOT NULL AS found, r.name, {age_shown('r.age', 'r.age_raw')} AS age_shown,
       r.class_name
FROM parsed x LEFT JOIN roster r ON x.id = r.id WHERE x.action = 'view'"""

SEARCH_REQUEST_TOTALS_SQL = f"""WITH {_PARSED},
terms AS (SELECT DISTINCT term FROM parsed WHERE action IN ('list', 'search')),
totals AS (SELECT t.term, count(r.id) AS total FROM terms t LEFT JOIN roster r ON {matches('r.name', 't.term')}
           GROUP BY t.term)
SELECT x.req_id, x.term, CAST(t.total AS BIGINT) AS total
FROM parsed x JOIN totals t ON x.term IS NOT DISTINCT FROM t.term
WHERE x.action IN ('list', 'search')"""

REMOVE_STUDENTS_SQL = f"""WITH {_PARSED}
SELECT id, min(req_id) AS req_id FROM parsed
WHERE action = 'remove' AND id IN (SELECT id FROM roster) GROUP BY id"""

EDIT_STUDENTS_SQL = f"""WITH {_PARSED}
SELECT id, req_id, name, {age_int('age')} AS age, {age_raw('age')} AS age_raw, class_name FROM parsed
WHERE action = 'edit' AND id IN (SELECT id FROM roster)
  AND name IS NOT NULL AND age IS NOT NULL AND class_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY req_id DESC) = 1"""

REGISTER_STUDENTS_SQL = f"""WITH {_PARSED}
SELECT k.last_id + row_number() OVER (ORDER BY x.req_id) AS id, x.req_id, x.name,
       {age_int('x.age')} AS age, {age_raw('x.age')} AS age_raw, x.class_name
FROM parsed x, roster_counter k
WHERE x.action = 'register' AND x.name <> '' AND x.age <> '' AND x.class_name <> ''"""

_WRITES = """
SELECT req_id AS seq,
  CASE action WHEN 'register' THEN 'insert' WHEN 'edit' THEN 'update' WHEN 'remove' THEN 'delete'
              ELSE 'view' END AS op,
  CASE WHEN action <> 'register' THEN id END AS id, name, age, class_name
FROM parsed WHERE action IN ('register', 'edit', 'remove', 'view')"""
_REPLAY = f"{_PARSED}, {apply_ctes(_WRITES, stale=False, probe_ops=('view',))}"

REPLAY_WEB_REQUESTS_SQL = f"WITH {_REPLAY} SELECT id, name, age, age_raw, class_name FROM final"

WEB_REQUEST_OUTCOMES_SQL = f"""WITH {_REPLAY}
SELECT x.req_id, x.action,
  CASE WHEN x.action = 'register' THEN o.id ELSE x.id END AS id,
  CASE WHEN x.action = 'list' THEN 'listed' WHEN x.action = 'search' THEN 'searched'
       WHEN o.outcome = 'invalid' THEN 'not_found' ELSE coalesce(o.outcome, x.action) END AS outcome
FROM parsed x LEFT JOIN outcomes o ON o.seq = x.req_id"""

# Each page against the students live just before it, by direct interval test.
PAGE_TOTALS_AS_OF_REQUEST_SQL = f"""WITH {_REPLAY},
versions AS (
  SELECT id, CAST(-9223372036854775807 - 1 AS BIGINT) AS start, name FROM roster
  UNION ALL SELECT o.id, o.seq, c.name FROM outcomes o JOIN c ON o.seq = c.seq WHERE o.outcome IN ('inserted', 'updated')
  UNION ALL SELECT id, seq, CAST(NULL AS VARCHAR) FROM outcomes WHERE outcome = 'deleted'),
spans AS (
  SELECT id, start, name, lead(start) OVER (PARTITION BY id ORDER BY start) AS stop FROM versions)
SELECT x.req_id, x.term,
  (SELECT count(*) FROM spans s
   WHERE s.name IS NOT NULL AND s.start < x.req_id AND (s.stop IS NULL OR s.stop > x.req_id)
     AND {matches('s.name', 'x.term')}) AS total
FROM parsed x WHERE x.action IN ('list', 'search')"""
