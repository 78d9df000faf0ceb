"""Small hand-made tables for the tests. Names and values are made up for the tests."""

from pyspark.sql import types as T

from rollbook import schema as S

# Stored students; ids 6 and 10 were issued and later deleted, so last_id is 10.
STUDENTS = [
    (1, "Ana Souza", 12, None, "7A"),
    (2, "MARIANA Lima", 13, None, "7A"),
    (3, "João Reis", 12, None, "7B"),
    (4, "JOÃO Melo", 14, None, "8A"),
    (5, "Ana Souza", 12, None, "7A"),
    (7, "Bia_100%", 0, None, "1A"),
    (8, "Rui\\D'Ávila", -3, None, "8B"),
    (9, "Leo\nPaz", None, "doze", "7B"),
]
LAST_ID = 10

# (term, ids it finds among STUDENTS)
SEARCHES = [
    (None, [1, 2, 3, 4, 5, 7, 8, 9]),
    ("", [1, 2, 3, 4, 5, 7, 8, 9]),
    ("ana", [1, 2, 5]),
    ("joão", [3]),
    ("JOÃO", [4]),
    ("joao", []),
    ("jo_o", [3, 4]),
    ("%", [1, 2, 3, 4, 5, 7, 8, 9]),
    ("_", [1, 2, 3, 4, 5, 7, 8, 9]),
    ("a%z", [1, 5, 9]),
    ("\\", [8]),
    ("'", [8]),
    (" ", [1, 2, 3, 4, 5]),
    ("o_p", [9]),
    (".", []),
]

# (age text, stored age); where the age is None the text is kept as age_raw.
AGES = [
    ("12", 12), ("012", 12), ("+12", 12), (" 12 ", 12), ("0", 0), ("-3", -3),
    ("12.0", 12), ("12.", 12), ("1e2", 100), ("1e1", 10), ("100e-2", 1), ("1.50e1", 15), ("\t11\n", 11),
    ("9007199254740993", 9007199254740993), ("9223372036854775807", 9223372036854775807),
    ("-9223372036854775808", -9223372036854775808),
    ("12.5", None), ("1e30", None), ("9223372036854775808", None), ("-9223372036854775809", None),
    ("abc", None), ("12d", None), ("0x10", None), ("NaN", None), ("", None), (" ", None),
    ("１２", None), ("12.0000000000000001", None), ("1e-1", None), (".", None), ("doze", None),
]

# (seq, op, id, name, age, class_name, expected outcome, reported id), applied to STUDENTS.
CHANGES = [
    (1, "update", 11, "Cedo", "9", "4A", "not_found", 11),
    (2, "insert", None, "Eva", "9", "4A", "inserted", 11),
    (3, "insert", None, "", "9", "4A", "skipped", None),
    (4, "update", 11, "Eva Luz", "10", "5A", "updated", 11),
    (5, "delete", 11, None, None, None, "deleted", 11),
    (6, "insert", None, "Gil", "0", " ", "inserted", 12),
    (7, "update", 11, "Eva", "9", "4A", "not_found", 11),
    (8, "delete", 11, None, None, None, "not_found", 11),
    (9, "update", 1, "Ana S.", "13", "8A", "updated", 1),
    (10, "update", 1, None, "14", "9A", "rejected", 1),
    (11, "update", 2, "", "", "", "updated", 2),
    (12, "update", 6, None, None, None, "not_found", 6),
    (13, "delete", 13, None, None, None, "not_found", 13),
    (14, "insert", None, "Ivo", "abc", "6B", "inserted", 13),
    (15, "delete", 3, None, None, None, "deleted", 3),
    (16, "insert", None, "Zoe", None, "6B", "skipped", None),
    (17, "update", 4, "JOÃO M.", "15", "9A", "updated", 4),
    (18, "update", 4, "JOÃO Melo", "16.0", "9B", "updated", 4),
]

FINAL = [
    (1, "Ana S.", 13, None, "8A"),
    (2, "", None, "", ""),
    (4, "JOÃO Melo", 16, None, "9B"),
    (5, "Ana Souza", 12, None, "7A"),
    (7, "Bia_100%", 0, None, "1A"),
    (8, "Rui\\D'Ávila", -3, None, "8B"),
    (9, "Leo\nPaz", None, "doze", "7B"),
    (12, "Gil", 0, None, " "),
    (13, "Ivo", None, "abc", "6B"),
]
FINAL_LAST_ID = 13


def students(spark, rows=STUDENTS):
    return spark.createDataFrame(rows, S.ROSTER)


def changes(spark, rows=CHANGES, logged=None):
    import datetime

    stamp = logged or datetime.datetime(2026, 3, 1, 12, 0, 0)
    return spark.createDataFrame([tuple(r[:6]) + (stamp,) for r in rows], S.CHANGES)


def terms(spark, values):
    return spark.createDataFrame([(i, t) for i, t in enumerate(values)], S.SEARCH_TERMS)


MAP = T.MapType(T.StringType(), T.StringType())
