import datetime

from fixtures import LAST_ID, students
from rollbook import schema as S
from rollbook.operators import web as W

STAMP = datetime.datetime(2026, 3, 1, 12, 0, 0)

# Made-up requests of the front end: (req_id, method, path, query, form, action, id, term)
REQUESTS = [
    (1, "GET", "/", None, None, "list", None, None),
    (2, "GET", "/", {"busca": "ana", "sucesso": "1"}, None, "search", None, "ana"),
    (3, "GET", "/", {"busca": ""}, None, "list", None, None),
    (4, "GET", "/", {"Busca": "ana"}, None, "list", None, None),
    (5, "POST", "/", None, {"nome": "Eva", "idade": "9", "turma": "4A"}, "register", None, None),
    (6, "POST", "/", None, {"NOME": "Eva", "id": "77"}, "register", None, None),
    (7, "GET", "/editar/0007", None, None, "view", 7, None),
    (8, "POST", "/editar/7", None, {"nome": "", "idade": "", "turma": ""}, "edit", 7, None),
    (9, "GET", "/remover/99999999999999999999", None, None, "remove", None, None),
    (10, "POST", "/remover/3", None, None, "method_not_allowed", None, None),
    (11, "GET", "/editar/abc", None, None, "no_route", None, None),
    (12, "GET", "/remover/-1", None, None, "no_route", None, None),
    (13, "GET", "/editar/7/", None, None, "no_route", None, None),
    (14, "GET", "/editar/7\n", None, None, "no_route", None, None),
    (15, "DELETE", "/", None, None, "method_not_allowed", None, None),
    (16, "get", "/", None, None, "method_not_allowed", None, None),
    (17, "GET", "/Editar/7", None, None, "no_route", None, None),
    (18, "GET", "/remover/3", None, None, "remove", 3, None),
    (19, "GET", "/remover/3", None, None, "remove", 3, None),
    (20, "POST", "/editar/4", None, {"nome": "X", "turma": "9Z"}, "edit", 4, None),
    (21, "GET", "/static/style.css", None, None, "no_route", None, None),
]


def requests(spark):
    rows = [(r[0], STAMP, r[1], r[2], r[3], r[4]) for r in REQUESTS]
    return spark.createDataFrame(rows, S.WEB_REQUESTS)


def test_routes(spark):
    got = {r.req_id: (r.action, r.id, r.term) for r in W.parse_web_requests(requests(spark)).collect()}
    assert got == {r[0]: (r[5], r[6], r[7]) for r in REQUESTS}


def test_form_fields_by_exact_key(spark):
    got = {r.req_id: (r.name, r.age, r.class_name) for r in W.extract_form_fields(requests(spark)).collect()}
    assert got[5] == ("Eva", "9", "4A")
    assert got[6] == (None, None, None)
    assert got[8] == ("", "", "")


def test_replay_outcomes(spark):
    parsed = W.parse_web_requests(requests(spark))
    resolved = W.replay_requests(students(spark), parsed, LAST_ID)
    outcomes = {r.req_id: (r.id, r.outcome) for r in W.request_outcomes(parsed, resolved).collect()}
    assert outcomes[1] == (None, "listed") and outcomes[2] == (None, "searched")
    assert outcomes[5] == (11, "inserted") and outcomes[6] == (None, "skipped")
    assert outcomes[7] == (7, "viewed") and outcomes[8] == (7, "updated")
    assert outcomes[9] == (None, "not_found")
    assert outcomes[10] == (None, "method_not_allowed")
    assert outcomes[18] == (3, "deleted") and outcomes[19] == (3, "not_found")
    assert outcomes[20] == (4, "rejected")
    rows = {r.id: tuple(r)[1:] for r in W.replayed_roster(students(spark), resolved).collect()}
    assert rows[7] == ("", None, "", "") and 3 not in rows and rows[11] == ("Eva", 9, None, "4A")


def test_register_edit_remove(spark):
    parsed = W.parse_web_requests(requests(spark))
    registered = W.register_students(parsed, LAST_ID).collect()
    assert [(r.id, r.req_id, r.name, r.age) for r in registered] == [(11, 5, "Eva", 9, )]
    edited = {r.id: r.req_id for r in W.edit_students(students(spark), parsed).collect()}
    assert edited == {7: 8}
    removed = {r.id: r.req_id for r in W.remove_students(students(spark), parsed).collect()}
    assert removed == {3: 18}
    views = {r.req_id: (r.found, r.name) for r in W.edit_form_views(students(spark), parsed).collect()}
    assert views == {7: (True, "Bia_100%")}


def test_page_totals_are_equal_for_long_term_lists(spark, monkeypatch):
    rows = [(100 + i, STAMP, "GET", "/", {"busca": t}, None) for i, t in enumerate(["ana", "JOÃO", "_o", "a%sou", "nobody", "%"])]
    parsed = W.parse_web_requests(requests(spark).unionByName(spark.createDataFrame(rows, S.WEB_REQUESTS)))
    totals = lambda: sorted(map(str, W.page_totals(students(spark), parsed, W.replay_requests(students(spark), parsed, LAST_ID)).collect()))
    short = totals()
    monkeypatch.setattr(W, "MAX_LITERAL_TERMS", 2)
    assert totals() == short and len(short) == 10
