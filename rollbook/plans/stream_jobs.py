"""Streaming jobs over the tables folder: the change feed or the request log as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook import schema as S
from rollbook.session import new_job_dir
from rollbook.sources.store import RosterStore
from rollbook.sources.tables import counter_values, read_counter, read_roster, read_search_terms
from rollbook.streaming.apply_stream import change_feed_handler, run_stream, seed_store, web_log_handler


def _change_stream(spark: SparkSession, tables_dir: str, name: str, with_terms: bool = False,
                   job_dir: str | None = None) -> RosterStore:
    job = job_dir or new_job_dir(spark, name)
    store = RosterStore(spark, f"{job}/store")
    seed_store(store, read_roster(spark, tables_dir), counter_values(read_counter(spark, tables_dir)))
    terms = read_search_terms(spark, tables_dir) if with_terms else None
    run_stream(spark, tables_dir, "change_log.parquet", S.CHANGES,
               change_feed_handler(store, terms), f"{job}/checkpoint")
    return store


def stream_change_log(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Keep a saved roster current from the change feed read as a stream; return its rows."""
    return _change_stream(spark, tables_dir, "stream_change_log", job_dir=job_dir).read_rows()


def stream_outcome_counts(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Running per-outcome counts while the change feed streams in."""
    store = _change_stream(spark, tables_dir, "stream_outcome_counts", job_dir=job_dir)
    return spark.read.schema("outcome string, changes long").parquet(store.latest().table_path("outcome_counts"))


def stream_search_counts(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Every search term's match count, kept current while the change feed streams in."""
    store = _change_stream(spark, tables_dir, "stream_search_counts", with_terms=True, job_dir=job_dir)
    return spark.read.schema("term_id long, term string, total long").parquet(
        store.latest().table_path("search_counts"))


def _web_stream(spark: SparkSession, tables_dir: str, name: str, page_totals: bool = False,
                job_dir: str | None = None) -> RosterStore:
    job = job_dir or new_job_dir(spark, name)
    store = RosterStore(spark, f"{job}/store")
    seed_store(store, read_roster(spark, tables_dir), counter_values(read_counter(spark, tables_dir)))
    run_stream(spark, tables_dir, "web_requests.parquet", S.WEB_REQUESTS,
               web_log_handler(store, page_totals=page_totals), f"{job}/checkpoint")
    return store


def stream_web_requests(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Keep a saved roster current from the request log read as a stream; return its rows."""
    return _web_stream(spark, tables_dir, "stream_web_requests", job_dir=job_dir).read_rows()


def stream_page_totals(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Per page asked for: its requests and the students it shows now, kept current while the log streams in."""
    store = _web_stream(spark, tables_dir, "stream_page_totals", page_totals=True, job_dir=job_dir)
    return spark.read.schema(S.PAGE_TOTALS).parquet(store.latest().table_path("page_totals"))
