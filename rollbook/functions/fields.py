"""Submitted fields: taking them from forms and checking their presence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Form keys of the register's pages: name, age and class, matched exactly.
FORM_KEYS = {"name": "nome", "age": "idade", "class_name": "turma"}
# Query-string key holding the search term.
SEARCH_KEY = "busca"

STUDENT_FIELDS = ("name", "age", "class_name")


def form_field(form: Column | str, key: str) -> Column:
    """Value of ``key`` in a map column: null when the map or the key is absent."""
    form_col = F.col(form) if isinstance(form, str) else form
    return F.try_element_at(form_col, F.lit(key))


def all_present(*cols: str) -> Column:
    """True when none of the columns is null (empty strings count as present)."""
    names = cols or STUDENT_FIELDS
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).isNotNull()
    return cond


def all_present_nonempty(*cols: str) -> Column:
    """True when every column is non-null and not the empty string."""
    names = cols or STUDENT_FIELDS
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).isNotNull() & (F.col(name) != F.lit(""))
    return cond
