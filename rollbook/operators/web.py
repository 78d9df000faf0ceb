"""The front end's request log as data: classify, convert, replay.

Every request is classified once (:func:`parse_web_requests`). The write
requests become a change feed in the change-log layout, so replaying the log is
the same set-based job as applying a change feed: registers are inserts, edits
updates, removals deletes, and edit-form views are keyed probes that only ask
whether their id is live at that moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.routes import (
    FORM_ACTIONS,
    ID_ACTIONS,
    WRITE_ACTIONS,
    form_columns,
    route_action,
    route_id,
    search_term,
)
from rollbook.functions.text import fold_ascii, term_predicate
from rollbook.operators.changes import (
    LONG_MIN,
    ApplyOptions,
    ResolvedChanges,
    fold_changes,
    resolve_changes,
    stored_rows,
)
from rollbook.operators.parallel import spread
from rollbook.operators.ranking import (
    DEFAULT_HOT_ROWS,
    DEFAULT_ROWS_PER_BUCKET,
    hot_keys,
    next_in_key,
    running_total,
    salted_join,
)
from rollbook.operators.search import MAX_LITERAL_TERMS, listing, match_many, search_many
from rollbook.schema import CHANGE_COLUMNS
from rollbook.session import materialize


def parse_web_requests(requests: DataFrame) -> DataFrame:
    """``req_id, action, id, term, name, age, class_name`` for every request."""
    action = route_action()
    parsed = requests.select("req_id", "received_at", "form", action.alias("action"), "path", "query")
    fields = form_columns("form")
    return parsed.select(
        "req_id",
        "action",
        F.when(F.col("action").isin(*ID_ACTIONS), route_id("path")).alias("id"),
        F.when(F.col("action") == "search", search_term("query")).alias("term"),
        *[F.when(F.col("action").isin(*FORM_ACTIONS), c).alias(n)
          for c, n in zip(fields, ["name", "age", "class_name"])],
        "received_at",
    )


def extract_form_fields(requests: DataFrame) -> DataFrame:
    """``req_id, name, age, class_name`` from every request that posted a form."""
    return requests.where(F.col("form").isNotNull()).select("req_id", *form_columns("form"))


def requests_to_changes(parsed: DataFrame, with_views: bool = False) -> DataFrame:
    """Write requests as changes: seq = req_id, register/edit/remove -> insert/update/delete.

    With ``with_views`` the edit-form views come along as keyed ``view`` probes.
    """
    mapping = dict(WRITE_ACTIONS)
    if with_views:
        mapping["view"] = "view"
    op = F.lit(None).cast("string")
    for action, name in mapping.items():
        op = F.when(F.col("action") == action, F.lit(name)).otherwise(op)
    return parsed.where(F.col("action").isin(*mapping)).select(
        F.col("req_id").alias("seq"),
        op.alias("op"),
        F.when(F.col("action") != "register", F.col("id")).alias("id"),
        "name",
        "age",
        "class_name",
        F.col("received_at").alias("logged_at"),
    ).select(*CHANGE_COLUMNS)


def replay_requests(roster: DataFrame, parsed: DataFrame, last_id: int, applied_up_to: int | None = None,
                    options: ApplyOptions = ApplyOptions()) -> ResolvedChanges:
    """Resolve every write and view of the log in req_id order.

    Requests at or below ``applied_up_to`` (a stream's position) are late and
    come out as ``stale``; by default nothing is.
    """
    changes = requests_to_changes(parsed, with_views=True)
    return resolve_changes(roster, changes, last_id, applied_up_to, probe_ops=("view",), options=options)


def request_outcomes(parsed: DataFrame, resolved: ResolvedChanges) -> DataFrame:
    """``req_id, action, id, outcome`` for every request of the log.

    An edit, remove or view whose id did not parse counts as ``not_found``.
    """
    applied = resolved.applied.select(F.col("seq").alias("req_id"), F.col("id").alias("a_id"), "outcome")
    outcome = (
        F.when(F.col("action") == "list", F.lit("listed"))
        .when(F.col("action") == "search", F.lit("searched"))
        .when(F.col("outcome") == "invalid", F.lit("not_found"))
        .otherwise(F.coalesce(F.col("outcome"), F.col("action")))
    )
    new_id = F.when(F.col("action") == "register", F.col("a_id")).otherwise(F.col("id"))
    return parsed.join(applied, "req_id", "left").select("req_id", "action", new_id.alias("id"), outcome.alias("outcome"))


def replayed_roster(roster: DataFrame, resolved: ResolvedChanges) -> DataFrame:
    return fold_changes(roster, resolved.applied)


def register_students(parsed: DataFrame, last_id: int, options: ApplyOptions = ApplyOptions()) -> DataFrame:
    """New students from register requests: ``id, req_id, name, age, age_raw, class_name``."""
    from rollbook.operators.changes import assign_ids, classify_changes

    changes = requests_to_changes(parsed.where(F.col("action") == "register"))
    classified = classify_changes(changes, None)
    if options.checkpoint:
        classified = materialize(classified, "registers")
    numbered = assign_ids(classified, last_id, options.rows_per_bucket).withColumnRenamed("seq", "req_id")
    return stored_rows(numbered, "id", "req_id")


def edit_students(roster: DataFrame, parsed: DataFrame) -> DataFrame:
    """Accepted edits of roster ids, last per id: ``id, req_id, name, age, age_raw, class_name``.

    Edits are checked against the roster as stored (registers and removes of
    the log are ignored): the last complete edit per id is picked by a
    partially aggregated ``max_by``, then kept where the id is stored.
    """
    edits = parsed.where(
        (F.col("action") == "edit") & F.col("id").isNotNull()
        & F.col("name").isNotNull() & F.col("age").isNotNull() & F.col("class_name").isNotNull()
    )
    # Aggregate first (a hot id collapses map-side), then keep roster ids only.
    latest = edits.groupBy("id").agg(
        F.max_by(F.struct("req_id", "name", "age", "class_name"), "req_id").alias("e")
    ).join(roster.select("id"), "id", "left_semi")
    return stored_rows(latest.select("id", "e.req_id", "e.name", "e.age", "e.class_name"), "id", "req_id")


def applied_edits(edited: DataFrame) -> DataFrame:
    """Edits in the resolved-change layout, for :func:`fold_changes`."""
    return edited.select(
        F.col("req_id").alias("seq"), "id", F.lit("updated").alias("outcome"),
        "name", F.coalesce(F.col("age").cast("string"), F.col("age_raw")).alias("age"), "class_name",
    )


def remove_students(roster: DataFrame, parsed: DataFrame) -> DataFrame:
    """``id, req_id``: roster ids named by a remove request, with the first such request."""
    removes = parsed.where((F.col("action") == "remove") & F.col("id").isNotNull())
    first = removes.groupBy("id").agg(F.min("req_id").alias("req_id"))
    return first.join(roster.select("id"), "id", "left_semi")


def edit_form_views(roster: DataFrame, parsed: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every view request answered from the stored roster, or not found.

    Views of a student with ``hot_rows`` of them or more are spread over several tasks.
    """
    views = parsed.where(F.col("action") == "view").select("req_id", "id")
    shown = listing(roster).withColumn("_found", F.lit(True))
    return salted_join(views, shown, "id", hot_keys(views, "id", hot_rows), F.col("req_id"), "left").select(
        "req_id", "id", F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        "name", "age_shown", "class_name",
    )


def search_request_totals(roster: DataFrame, parsed: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``req_id, term, total`` for every list or search request against the stored roster.

    Each distinct term is counted once (terms broadcast in checked slices),
    then the totals go back to the requests by a join on the term. Requests for
    a term with ``hot_rows`` of them or more are spread over several tasks.
    """
    pages = parsed.where(F.col("action").isin("list", "search")).select("req_id", "term")
    terms = pages.where(F.col("term").isNotNull()).select("term").distinct()
    keyed_terms = terms.select(F.col("term").alias("term_id"), "term")
    pairs = search_many(roster, keyed_terms)
    totals = pairs.groupBy(F.col("term_id").alias("term")).agg(F.count(F.lit(1)).alias("_n"))
    everyone = roster.select(F.count(F.lit(1))).scalar()
    return salted_join(pages, totals, "term", hot_keys(pages, "term", hot_rows), F.col("req_id"), "left").select(
        "req_id", "term",
        F.when(F.col("term").isNull(), everyone).otherwise(F.coalesce(F.col("_n"), F.lit(0))).cast("long").alias("total"),
    )


def page_totals(roster: DataFrame, parsed: DataFrame, resolved: ResolvedChanges,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``req_id, term, total``: students a list or search page showed when it was served.

    Every student's name goes through versions: the stored row (before every
    request), a register, each accepted edit, and a removal that ends it. A
    version lasts until the id's next version starts (found per id without
    putting a hot id in one task, see :func:`next_in_key`). Each version whose
    name a page term finds adds +1 at its start and -1 at its end; a page at
    req_id r shows the running sum of its term's events before r, taken per
    term and time bucket (:func:`running_total`). A list page counts like an
    empty term: every live student.
    """
    applied = materialize(resolved.applied.select("seq", "id", "outcome", "name"), "replayed")
    versions = (
        roster.select("id", F.lit(LONG_MIN).alias("start"), "name")
        .unionByName(applied.where(F.col("outcome").isin("inserted", "updated"))
                     .select("id", F.col("seq").alias("start"), "name"))
        .unionByName(applied.where(F.col("outcome") == "deleted")
                     .select("id", F.col("seq").alias("start"), F.lit(None).cast("string").alias("name")))
    )
    timed = next_in_key(versions, "id", "start", "end", rows_per_bucket).where(F.col("name").isNotNull())
    folded = materialize(timed.select("start", "end", fold_ascii(F.col("name")).alias("_folded")), "versions")

    pages = parsed.where(F.col("action").isin("list", "search")).select(
        "req_id", "term", F.coalesce(F.col("term"), F.lit("")).alias("term_key"))
    keys = pages.select("term_key").distinct()
    listed = keys.limit(MAX_LITERAL_TERMS + 1).collect()
    if len(listed) <= MAX_LITERAL_TERMS:
        hits = [F.when(term_predicate(F.col("_folded"), r["term_key"]), F.lit(r["term_key"])) for r in listed]
        matched = (spread(folded).select("start", "end", F.explode(F.array(*hits)).alias("term_key"))
                   .where(F.col("term_key").isNotNull())) if hits else folded.select(
            "start", "end", F.lit(None).cast("string").alias("term_key")).limit(0)
    else:
        terms = keys.select(F.col("term_key").alias("term_id"), F.col("term_key").alias("term"))
        matched = match_many(folded, terms).select("start", "end", F.col("term_id").alias("term_key"))

    no_req = F.lit(None).cast("long").alias("req_id")
    # All that happens to a term at one time is one event: the stored roster, which was
    # there before every request, is a row per term and not a row per student.
    steps = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("delta")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("delta")))
    events = (
        matched.select("term_key", F.explode(steps).alias("s")).where(F.col("s.at").isNotNull())
        .groupBy("term_key", F.col("s.at").alias("at")).agg(F.sum("s.delta").alias("delta"))
        .select("term_key", "at", "delta", no_req)
        .unionByName(pages.select("term_key", F.col("req_id").alias("at"), F.lit(0).cast("long").alias("delta"), "req_id"))
    )
    summed = running_total(materialize(events, "page_events"), "term_key", "at", "delta", "total", rows_per_bucket)
    return summed.where(F.col("req_id").isNotNull()).join(pages.select("req_id", "term"), "req_id").select(
        "req_id", "term", F.col("total").cast("long").alias("total"))
