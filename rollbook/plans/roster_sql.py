"""DuckDB SQL stating what the roster jobs return (see :mod:`sql_parts`)."""

from rollbook.plans.sql_parts import age_int, age_shown, matches

ROSTER_ROWS_SQL = "SELECT id, name, age, age_raw, class_name FROM roster"

COUNT_ROSTER_SQL = "SELECT count(*) AS total FROM roster"

PROJECT_LISTING_SQL = f"SELECT id, name, {age_shown()} AS age_shown, class_name FROM roster"

PROJECT_EDIT_VIEW_SQL = f"SELECT name, {age_shown()} AS age_shown, class_name FROM roster"

SEARCH_NAME_ANA_SQL = f"SELECT id, name, age, age_raw, class_name FROM roster WHERE {matches('name', chr(39) + 'ana' + chr(39))}"

SEARCH_PAGE_ANA_SQL = f"""
SELECT id, name, {age_shown()} AS age_shown, class_name, count(*) OVER () AS total
FROM roster WHERE {matches('name', chr(39) + 'ana' + chr(39))}"""

HOME_PAGE_LISTING_SQL = f"SELECT id, name, {age_shown()} AS age_shown, class_name, count(*) OVER () AS total FROM roster"

SEARCH_MANY_SQL = f"SELECT t.term_id, r.id FROM search_terms t JOIN roster r ON {matches('r.name', 't.term')}"

COUNT_MATCHES_SQL = f"""
SELECT t.term_id, t.term, CAST(count(r.id) AS BIGINT) AS total
FROM search_terms t LEFT JOIN roster r ON {matches('r.name', 't.term')}
GROUP BY t.term_id, t.term"""

LOOKUP_IDS_SQL = """
SELECT id, name, age, age_raw, class_name FROM roster
WHERE id IN (SELECT id FROM lookup_keys WHERE id IS NOT NULL)"""

MISSING_IDS_SQL = """
SELECT id, count(*) AS requests FROM lookup_keys k
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM roster r WHERE r.id = k.id)
GROUP BY id"""

DUPLICATE_STUDENTS_SQL = """
SELECT id, min(id) OVER w AS first_id, count(*) OVER w AS copies FROM roster
WINDOW w AS (PARTITION BY name, age, age_raw, class_name)
QUALIFY count(*) OVER w >= 2"""

VALIDATE_ROSTER_SQL = f"""
SELECT id, rule FROM (
  SELECT id, 'age_both' AS rule FROM roster WHERE age IS NOT NULL AND age_raw IS NOT NULL
  UNION ALL SELECT id, 'age_none' FROM roster WHERE age IS NULL AND age_raw IS NULL
  UNION ALL SELECT id, 'age_raw_integer' FROM roster WHERE age_raw IS NOT NULL AND {age_int('age_raw')} IS NOT NULL
  UNION ALL SELECT id, 'id_not_positive' FROM roster WHERE id < 1
  UNION ALL SELECT r.id, 'id_above_counter' FROM roster r, roster_counter k WHERE r.id > k.last_id)"""
