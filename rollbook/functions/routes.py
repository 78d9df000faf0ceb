"""Classification of raw requests by the front end's routes.

Routes, matched exactly and case-sensitively:

    GET  /                  list, or search when query key 'busca' is non-empty
    POST /                  register (form keys 'nome', 'idade', 'turma')
    GET  /editar/<digits>   view one student
    POST /editar/<digits>   edit one student
    GET  /remover/<digits>  remove one student

Any other method on one of these paths is ``method_not_allowed``; any other path
(a trailing slash included) is ``no_route``. An id beyond BIGINT reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.fields import FORM_KEYS, SEARCH_KEY, form_field

# \z is the very end of the text (``$`` would also accept a final line break).
EDIT_PATH = r"^/editar/([0-9]+)\z"
REMOVE_PATH = r"^/remover/([0-9]+)\z"

ID_ACTIONS = ("view", "edit", "remove")
FORM_ACTIONS = ("register", "edit")
WRITE_ACTIONS = {"register": "insert", "edit": "update", "remove": "delete"}


def search_term(query: Column | str = "query") -> Column:
    return form_field(query, SEARCH_KEY)


def route_action(method: Column | str = "method", path: Column | str = "path",
                 query: Column | str = "query") -> Column:
    m = F.col(method) if isinstance(method, str) else method
    p = F.col(path) if isinstance(path, str) else path
    term = search_term(query)
    has_term = term.isNotNull() & (term != F.lit(""))
    root = (
        F.when(m == "GET", F.when(has_term, F.lit("search")).otherwise(F.lit("list")))
        .when(m == "POST", F.lit("register"))
        .otherwise(F.lit("method_not_allowed"))
    )
    edit = (
        F.when(m == "GET", F.lit("view"))
        .when(m == "POST", F.lit("edit"))
        .otherwise(F.lit("method_not_allowed"))
    )
    remove = F.when(m == "GET", F.lit("remove")).otherwise(F.lit("method_not_allowed"))
    return (
        F.when(p == "/", root)
        .when(p.rlike(EDIT_PATH), edit)
        .when(p.rlike(REMOVE_PATH), remove)
        .otherwise(F.lit("no_route"))
    )


def route_id(path: Column | str = "path") -> Column:
    """The student id in an edit or remove path, null when absent or beyond BIGINT."""
    p = F.col(path) if isinstance(path, str) else path
    digits = F.coalesce(
        F.nullif(F.regexp_extract(p, EDIT_PATH, 1), F.lit("")),
        F.nullif(F.regexp_extract(p, REMOVE_PATH, 1), F.lit("")),
    )
    return digits.try_cast("long")


def form_columns(form: Column | str = "form") -> list[Column]:
    """``name, age, class_name`` taken from a posted form by their exact keys."""
    return [form_field(form, key).alias(col) for col, key in FORM_KEYS.items()]
