"""Jobs: functions of ``(spark, tables_dir)`` that read the register's tables and
return a result DataFrame, writing new roster versions where the job is a write.

``tables_dir`` holds ``roster.parquet``, ``roster_counter.parquet``,
``change_log.parquet``, ``web_requests.parquet``, ``search_terms.parquet`` and
``lookup_keys.parquet``. Jobs that write put a fresh versioned store under the
session's shared folder (``spark.checkpoint.dir``) and return what they read back.
"""
