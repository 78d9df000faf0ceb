"""Row-by-row model of the register, used as a brute-force oracle in tests.

It applies changes one at a time in seq order exactly as the register's rules
read, with plain Python data structures, so the set-based Spark jobs can be
compared with it on small inputs.
"""

from __future__ import annotations

import re

_NUMERIC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_SPACE = " \t\n\r\x0b\x0c"


def coerce_age(text):
    """(age, age_raw) by exact decimal arithmetic."""
    if text is None:
        return None, None
    t = text.strip(_SPACE)
    if _NUMERIC.fullmatch(t):
        from decimal import Decimal, localcontext

        with localcontext() as ctx:
            ctx.prec = 10000
            try:
                value = Decimal(t)
            except Exception:
                value = None
            if value is not None and value.is_zero():
                return 0, None
            if value is not None and abs(value.adjusted()) < 5000 and value == value.to_integral_value():
                as_int = int(value)
                if -(2**63) <= as_int < 2**63:
                    return as_int, None
    return None, text


def apply_changes(roster, changes, last_id, last_seq, probe_ops=()):
    """Apply ``changes`` (dicts) to ``roster`` ({id: (name, age, age_raw, class)}).

    Returns (final roster, outcomes {seq: (op, id, outcome)}, last_id, last_seq).
    """
    rows = dict(roster)
    seen = {}
    for ch in changes:
        seen.setdefault(ch["seq"], ch)
    outcomes = {}
    highest = last_seq
    for seq in sorted(seen):
        ch = seen[seq]
        op, key = ch["op"], ch["id"]
        highest = seq if highest is None else max(highest, seq)
        keyed = ("update", "delete") + tuple(probe_ops)
        if last_seq is not None and seq <= last_seq:
            outcomes[seq] = (op, key, "stale")
        elif op not in ("insert",) + keyed:
            outcomes[seq] = (op, key, "invalid")
        elif op in keyed and key is None:
            outcomes[seq] = (op, key, "invalid")
        elif op == "insert" and key is not None:
            outcomes[seq] = (op, key, "invalid")
        elif op == "insert":
            fields = (ch["name"], ch["age"], ch["class_name"])
            if any(f is None or f == "" for f in fields):
                outcomes[seq] = (op, None, "skipped")
            else:
                last_id += 1
                age, raw = coerce_age(ch["age"])
                rows[last_id] = (ch["name"], age, raw, ch["class_name"])
                outcomes[seq] = (op, last_id, "inserted")
        elif key not in rows:
            outcomes[seq] = (op, key, "not_found")
        elif op == "update":
            if ch["name"] is None or ch["age"] is None or ch["class_name"] is None:
                outcomes[seq] = (op, key, "rejected")
            else:
                age, raw = coerce_age(ch["age"])
                rows[key] = (ch["name"], age, raw, ch["class_name"])
                outcomes[seq] = (op, key, "updated")
        elif op == "delete":
            del rows[key]
            outcomes[seq] = (op, key, "deleted")
        else:
            outcomes[seq] = (op, key, "viewed")
    return rows, outcomes, last_id, highest


def search_matches(name: str, term) -> bool:
    """The register's LIKE '%term%' with ASCII-only case folding."""
    if term is None or term == "":
        return True
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n, t = name.translate(table), term.translate(table)
    regex = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in t)
    return re.search(regex, n, flags=re.DOTALL) is not None
