"""Shared pieces of the DuckDB SQL that states what the jobs return.

The SQL runs over the register's tables registered as views under their own
names. It is written independently of the Spark jobs (window functions and
correlated subqueries instead of bucketed ranks and salted joins) so that tests
can compare the two.
"""

from __future__ import annotations

# Lower ASCII A-Z only.
def fold(expr: str) -> str:
    return f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def matches(name: str, term: str) -> str:
    """The search rule; DuckDB's LIKE has no escape character, so no doubling."""
    return f"({fold(name)} LIKE '%' || {fold(f'coalesce({term}, {chr(39)}{chr(39)})')} || '%')"


# ASCII white space trimmed before an age text is read.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def age_int(expr: str) -> str:
    """The stored integer age of a submitted text, or NULL."""
    t = f"trim({expr}, {_WS})"
    d = f"TRY_CAST({t} AS DOUBLE)"
    return (
        f"(CASE WHEN {expr} IS NULL THEN NULL"
        f" WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT)"
        f" WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
        f" AND {d} = floor({d}) AND abs({d}) < 9.2e18 THEN CAST({d} AS BIGINT) END)"
    )


def age_raw(expr: str) -> str:
    return f"(CASE WHEN {expr} IS NOT NULL AND {age_int(expr)} IS NULL THEN {expr} END)"


def age_shown(age: str = "age", raw: str = "age_raw") -> str:
    return f"coalesce(CAST({age} AS VARCHAR), {raw})"


def apply_ctes(changes: str, stale: bool, probe_ops: tuple[str, ...] = ()) -> str:
    """CTEs resolving a change source ``changes`` (seq, op, id, name, age, class_name).

    Defines ``ins`` (admitted inserts and new ids), ``births``, ``deaths``,
    ``judged`` (keyed changes with outcome), ``outcomes`` (seq, op, id, outcome)
    and ``final`` (the roster afterwards).
    """
    keyed_ops = ", ".join(f"'{op}'" for op in ("update", "delete") + probe_ops)
    all_ops = ", ".join(f"'{op}'" for op in ("insert", "update", "delete") + probe_ops)
    stale_rule = "WHEN c.seq <= k.last_seq THEN 'stale'" if stale else ""
    return f"""
c AS (SELECT DISTINCT seq, op, id, name, age, class_name FROM ({changes}) src),
k AS (SELECT last_id, last_seq FROM roster_counter),
v AS (
  SELECT c.*, CASE {stale_rule}
    WHEN c.op IS NULL OR c.op NOT IN ({all_ops}) THEN 'invalid'
    WHEN c.op IN ({keyed_ops}) AND c.id IS NULL THEN 'invalid'
    WHEN c.op = 'insert' AND c.id IS NOT NULL THEN 'invalid' END AS q
  FROM c, k),
ins AS (
  SELECT v.seq, k.last_id + row_number() OVER (ORDER BY v.seq) AS new_id, v.name, v.age, v.class_name
  FROM v, k
  WHERE v.q IS NULL AND v.op = 'insert' AND v.name <> '' AND v.age <> '' AND v.class_name <> ''),
births AS (SELECT id, CAST(NULL AS BIGINT) AS born FROM roster UNION ALL SELECT new_id, seq FROM ins),
keyed AS (SELECT * FROM v WHERE q IS NULL AND op IN ({keyed_ops})),
deaths AS (
  SELECT x.id, min(x.seq) AS died FROM keyed x JOIN births b ON x.id = b.id
  WHERE x.op = 'delete' AND (b.born IS NULL OR x.seq > b.born) GROUP BY x.id),
judged AS (
  SELECT x.seq, x.op, x.id, x.name, x.age, x.class_name, CASE
    WHEN b.id IS NULL OR (b.born IS NOT NULL AND x.seq <= b.born)
         OR (d.died IS NOT NULL AND x.seq > d.died) THEN 'not_found'
    WHEN x.op = 'delete' THEN 'deleted'
    WHEN x.op = 'update' AND (x.name IS NULL OR x.age IS NULL OR x.class_name IS NULL) THEN 'rejected'
    WHEN x.op = 'update' THEN 'updated'
    ELSE 'viewed' END AS outcome
  FROM keyed x LEFT JOIN births b ON x.id = b.id LEFT JOIN deaths d ON x.id = d.id),
outcomes AS (
  SELECT seq, op, id, q AS outcome FROM v WHERE q IS NOT NULL
  UNION ALL SELECT seq, op, CAST(NULL AS BIGINT), 'skipped' FROM v
    WHERE q IS NULL AND op = 'insert' AND seq NOT IN (SELECT seq FROM ins)
  UNION ALL SELECT seq, 'insert', new_id, 'inserted' FROM ins
  UNION ALL SELECT seq, op, id, outcome FROM judged),
base AS (
  SELECT id, name, age, age_raw, class_name FROM roster
  UNION ALL SELECT new_id, name, {age_int('age')}, {age_raw('age')}, class_name FROM ins),
latest AS (
  SELECT id, name, age, class_name FROM judged WHERE outcome = 'updated'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
final AS (
  SELECT b.id,
    CASE WHEN l.id IS NULL THEN b.name ELSE l.name END AS name,
    CASE WHEN l.id IS NULL THEN b.age ELSE {age_int('l.age')} END AS age,
    CASE WHEN l.id IS NULL THEN b.age_raw ELSE {age_raw('l.age')} END AS age_raw,
    CASE WHEN l.id IS NULL THEN b.class_name ELSE l.class_name END AS class_name
  FROM base b LEFT JOIN latest l ON b.id = l.id
  WHERE b.id NOT IN (SELECT id FROM deaths))"""
