"""DuckDB SQL stating what the change-feed jobs return (see :mod:`sql_parts`)."""

from rollbook.plans.sql_parts import age_int, age_raw, apply_ctes, matches

_FEED = "SELECT seq, op, id, name, age, class_name FROM change_log"
_APPLY = apply_ctes(_FEED, stale=True)

APPLY_CHANGE_LOG_SQL = f"WITH {_APPLY} SELECT id, name, age, age_raw, class_name FROM final"

CHANGE_OUTCOMES_SQL = f"WITH {_APPLY} SELECT seq, op, id, outcome FROM outcomes"

NEXT_COUNTER_SQL = f"""WITH {_APPLY}
SELECT CAST(k.last_id + (SELECT count(*) FROM ins) AS BIGINT) AS last_id,
       CAST(greatest(k.last_seq, coalesce((SELECT max(seq) FROM c), k.last_seq)) AS BIGINT) AS last_seq
FROM k"""

OUTCOME_COUNTS_SQL = f"""WITH {_APPLY}
SELECT n.outcome, CAST(count(o.seq) AS BIGINT) AS changes
FROM (VALUES ('stale'), ('invalid'), ('skipped'), ('inserted'), ('not_found'), ('rejected'),
             ('updated'), ('deleted')) n(outcome)
LEFT JOIN outcomes o ON o.outcome = n.outcome GROUP BY n.outcome"""

STUDENT_LIFECYCLES_SQL = f"""WITH {_APPLY}
SELECT b.id, b.born AS born_seq, d.died AS died_seq,
       CAST(coalesce(u.updated, 0) AS BIGINT) AS updated, CAST(coalesce(u.rejected, 0) AS BIGINT) AS rejected
FROM births b LEFT JOIN deaths d ON b.id = d.id
LEFT JOIN (SELECT id, count(*) FILTER (WHERE outcome = 'updated') AS updated,
                  count(*) FILTER (WHERE outcome = 'rejected') AS rejected
           FROM judged GROUP BY id) u ON b.id = u.id"""

CHANGED_STUDENTS_SQL = f"""WITH {_APPLY}
SELECT coalesce(r.id, f.id) AS id,
       CASE WHEN r.id IS NULL THEN 'added' WHEN f.id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM roster r FULL OUTER JOIN final f ON r.id = f.id
WHERE r.id IS NULL OR f.id IS NULL
   OR r.name IS DISTINCT FROM f.name OR r.age IS DISTINCT FROM f.age
   OR r.age_raw IS DISTINCT FROM f.age_raw OR r.class_name IS DISTINCT FROM f.class_name"""

# The default audit point: halfway between the counter's last_seq and the feed's highest seq.
_AS_OF = """(SELECT (k.last_seq + greatest(coalesce(m.top, k.last_seq), k.last_seq)) // 2
             FROM roster_counter k, (SELECT max(seq) AS top FROM change_log) m)"""
ROSTER_AS_OF_SEQ_SQL = (
    f"WITH {apply_ctes(_FEED + ' WHERE seq <= ' + _AS_OF, stale=True)} "
    "SELECT id, name, age, age_raw, class_name FROM final"
)

STREAM_SEARCH_COUNTS_SQL = f"""WITH {_APPLY}
SELECT t.term_id, t.term, CAST(count(f.id) AS BIGINT) AS total
FROM search_terms t LEFT JOIN final f ON {matches('f.name', 't.term')}
GROUP BY t.term_id, t.term"""

ASSIGN_IDS_SQL = f"WITH {_APPLY} SELECT seq, new_id AS id FROM ins"

INSERT_STUDENTS_SQL = f"""WITH {_APPLY}
SELECT id, name, age, age_raw, class_name FROM roster
UNION ALL SELECT new_id, name, {age_int('age')}, {age_raw('age')}, class_name FROM ins"""

UPDATE_STUDENTS_SQL = f"""
WITH u AS (
  SELECT DISTINCT c.seq, c.id, c.name, c.age, c.class_name FROM change_log c, roster_counter k
  WHERE c.seq > k.last_seq AND c.op = 'update' AND c.id IS NOT NULL
    AND c.name IS NOT NULL AND c.age IS NOT NULL AND c.class_name IS NOT NULL
    AND c.id IN (SELECT id FROM roster)),
w AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT r.id,
  CASE WHEN w.id IS NULL THEN r.name ELSE w.name END AS name,
  CASE WHEN w.id IS NULL THEN r.age ELSE {age_int('w.age')} END AS age,
  CASE WHEN w.id IS NULL THEN r.age_raw ELSE {age_raw('w.age')} END AS age_raw,
  CASE WHEN w.id IS NULL THEN r.class_name ELSE w.class_name END AS class_name
FROM roster r LEFT JOIN w ON r.id = w.id"""

DELETE_STUDENTS_SQL = """
SELECT id, name, age, age_raw, class_name FROM roster
WHERE id NOT IN (SELECT c.id FROM change_log c, roster_counter k
                 WHERE c.seq > k.last_seq AND c.op = 'delete' AND c.id IS NOT NULL)"""

COERCE_AGE_SQL = f"""
SELECT age_text, {age_int('age_text')} AS age, {age_raw('age_text')} AS age_raw
FROM (SELECT DISTINCT age AS age_text FROM change_log)"""

REQUIRE_INSERT_FIELDS_SQL = """
SELECT DISTINCT seq, (coalesce(name, '') <> '' AND coalesce(age, '') <> '' AND coalesce(class_name, '') <> '')
       AS admitted
FROM change_log WHERE op = 'insert'"""

CHECK_UPDATE_FIELDS_SQL = """
SELECT DISTINCT seq, id, (name IS NOT NULL AND age IS NOT NULL AND class_name IS NOT NULL) AS complete
FROM change_log WHERE op = 'update'"""
