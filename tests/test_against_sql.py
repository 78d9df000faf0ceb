"""Each job against the DuckDB SQL that states what it returns, over the shared tables."""

import collections

import duckdb
import pytest

from rollbook.plans import change_jobs as CJ
from rollbook.plans import change_sql as CS
from rollbook.plans import roster_jobs as RJ
from rollbook.plans import roster_sql as RS
from rollbook.plans import web_jobs as WJ
from rollbook.plans import web_sql as WS

TABLES = ["roster", "roster_counter", "change_log", "web_requests", "search_terms", "lookup_keys"]

CASES = {
    "apply_change_log": (CJ.apply_change_log, CS.APPLY_CHANGE_LOG_SQL),
    "change_outcomes": (CJ.change_outcomes, CS.CHANGE_OUTCOMES_SQL),
    "next_counter": (CJ.next_counter, CS.NEXT_COUNTER_SQL),
    "outcome_counts": (CJ.outcome_counts, CS.OUTCOME_COUNTS_SQL),
    "roster_as_of_seq": (CJ.roster_as_of_seq, CS.ROSTER_AS_OF_SEQ_SQL),
    "coerce_age": (CJ.coerce_age, CS.COERCE_AGE_SQL),
    "require_insert_fields": (CJ.require_insert_fields, CS.REQUIRE_INSERT_FIELDS_SQL),
    "check_update_fields": (CJ.check_update_fields, CS.CHECK_UPDATE_FIELDS_SQL),
    "assign_ids": (CJ.assign_ids, CS.ASSIGN_IDS_SQL),
    "insert_students": (CJ.insert_students, CS.INSERT_STUDENTS_SQL),
    "update_students": (CJ.update_students, CS.UPDATE_STUDENTS_SQL),
    "delete_students": (CJ.delete_students, CS.DELETE_STUDENTS_SQL),
    "student_lifecycles": (CJ.student_lifecycles, CS.STUDENT_LIFECYCLES_SQL),
    "changed_students": (CJ.changed_students, CS.CHANGED_STUDENTS_SQL),
    "apply_change_log_in_batches": (lambda s, d: CJ.apply_change_log_in_batches(s, d, rows_per_run=700),
                                    CS.APPLY_CHANGE_LOG_SQL),
    "project_listing": (RJ.project_listing, RS.PROJECT_LISTING_SQL),
    "project_edit_view": (RJ.project_edit_view, RS.PROJECT_EDIT_VIEW_SQL),
    "scan_roster": (RJ.scan_roster, RS.ROSTER_ROWS_SQL),
    "save_roster": (RJ.save_roster, RS.ROSTER_ROWS_SQL),
    "validate_roster": (RJ.validate_roster, RS.VALIDATE_ROSTER_SQL),
    "duplicate_students": (RJ.duplicate_students, RS.DUPLICATE_STUDENTS_SQL),
    "search_name": (RJ.search_name, RS.SEARCH_NAME_ANA_SQL),
    "search_page": (RJ.search_page, RS.SEARCH_PAGE_ANA_SQL),
    "home_page_listing": (RJ.home_page_listing, RS.HOME_PAGE_LISTING_SQL),
    "search_many": (RJ.search_many, RS.SEARCH_MANY_SQL),
    "count_matches": (RJ.count_matches, RS.COUNT_MATCHES_SQL),
    "count_roster": (RJ.count_roster, RS.COUNT_ROSTER_SQL),
    "lookup_ids": (RJ.lookup_ids, RS.LOOKUP_IDS_SQL),
    "missing_ids": (RJ.missing_ids, RS.MISSING_IDS_SQL),
    "parse_web_requests": (WJ.parse_web_requests, WS.PARSE_WEB_REQUESTS_SQL),
    "extract_form_fields": (WJ.extract_form_fields, WS.EXTRACT_FORM_FIELDS_SQL),
    "edit_form_views": (WJ.edit_form_views, WS.EDIT_FORM_VIEWS_SQL),
    "search_request_totals": (WJ.search_request_totals, WS.SEARCH_REQUEST_TOTALS_SQL),
    "remove_students": (WJ.remove_students, WS.REMOVE_STUDENTS_SQL),
    "edit_students": (WJ.edit_students, WS.EDIT_STUDENTS_SQL),
    "register_students": (WJ.register_students, WS.REGISTER_STUDENTS_SQL),
    "replay_web_requests": (WJ.replay_web_requests, WS.REPLAY_WEB_REQUESTS_SQL),
    "web_request_outcomes": (WJ.web_request_outcomes, WS.WEB_REQUEST_OUTCOMES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return folder, con


def bag(rows):
    return collections.Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    got = bag(job(spark, folder).collect())
    want = bag(con.execute(sql).fetchall())
    assert got == want
