"""Checks of a stored roster: rule violations and duplicate students."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.age import with_coerced_age
from rollbook.operators.ranking import DEFAULT_HOT_ROWS, hot_keys, salted_join

CONTENT_COLUMNS = ["name", "age", "age_raw", "class_name"]


def validate_roster(roster: DataFrame, last_id: int) -> DataFrame:
    """``id, rule`` for every rule a stored row breaks; no rows for a clean roster.

    Rules: ``age_both``, ``age_none``, ``age_raw_integer`` (the text reads as an
    integer and belongs in ``age``), ``id_not_positive``, ``id_above_counter``.
    All row-local: one pass over the roster, no shuffle.
    """
    typed = with_coerced_age(roster.select("id", "age", "age_raw"), "age_raw", "_raw_int", "_raw_rest")
    raw_as_int = F.col("_raw_int")
    checks = [
        ("age_both", F.col("age").isNotNull() & F.col("age_raw").isNotNull()),
        ("age_none", F.col("age").isNull() & F.col("age_raw").isNull()),
        ("age_raw_integer", F.col("age_raw").isNotNull() & raw_as_int.isNotNull()),
        ("id_not_positive", F.col("id") < 1),
        ("id_above_counter", F.col("id") > F.lit(last_id)),
    ]
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks]), lambda r: r.isNotNull()
    )
    return typed.select("id", F.explode(broken).alias("rule"))


def duplicate_students(roster: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``id, first_id, copies`` for rows equal to another in every field but the id.

    Groups are counted with a partially aggregated group-by (a huge group of
    copies is collapsed map-side), then joined back on a hash of the content and
    the content itself. A student stored ``hot_rows`` times or more is spread over
    several tasks.
    """
    content = F.xxhash64(*CONTENT_COLUMNS).alias("_content")
    keyed = roster.select("id", *CONTENT_COLUMNS, content)
    groups = (
        roster.groupBy(*CONTENT_COLUMNS)
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(content, F.struct(*CONTENT_COLUMNS).alias("_group"), "first_id", "copies")
    )
    joined = salted_join(keyed, groups, "_content", hot_keys(keyed, "_content", hot_rows), F.col("id"))
    return joined.where(F.struct(*CONTENT_COLUMNS).eqNullSafe(F.col("_group"))).select("id", "first_id", "copies")


def class_summary(roster: DataFrame) -> DataFrame:
    """Per class: ``students``, ``age_unread`` (no integer age) and ``median_age``.

    The median is the smallest stored age that at least half of the class's ages do
    not exceed. It is found over one row per class and age, so a large class is
    never sorted student by student.
    """
    ages = roster.groupBy("class_name", "age").agg(F.count(F.lit(1)).alias("n"))
    by_age = Window.partitionBy("class_name").orderBy(F.col("age").asc_nulls_last())
    known = F.when(F.col("age").isNotNull(), F.col("n"))
    counted = ages.select(
        "*", F.sum(known).over(by_age).alias("_below"), F.sum(known).over(Window.partitionBy("class_name")).alias("_known"))
    return counted.groupBy("class_name").agg(
        F.sum("n").alias("students"),
        F.coalesce(F.sum(F.when(F.col("age").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("age_unread"),
        F.min(F.when(F.col("_below") * 2 >= F.col("_known"), F.col("age"))).alias("median_age"),
    )
