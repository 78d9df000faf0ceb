"""Typing of submitted age text.

The register stores an age as an integer when the submitted text reads as one and
keeps the text aside otherwise, so exactly one of ``age`` and ``age_raw`` is set.
After trimming ASCII white space a text reads as an integer when it is an optional
sign, ASCII digits with an optional point and fraction (or a point and digits),
and an optional exponent, and its exact value is whole and fits in a BIGINT:
'013' -> 13, ' 11 ' -> 11, '12.0' -> 12, '1e1' -> 10, while '12.5', 'doze',
'0x10', '1e30', '' and full-width digits stay text.

The value is worked out exactly with string arithmetic on the digits (no
floating point), all as built-in expressions: the digits without leading zeros,
the trailing zeros moved into the exponent, and the result written out as plain
digits only when it is whole and at most 19 digits long, then ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space trimmed from both ends: space, tab, LF, CR, form feed, vertical tab.
_EDGE_SPACE = " \t\n\r\f\x0b"
# Sign, digits with optional point and fraction (or point and digits), exponent. Runs of
# digits are possessive (++, *+): a text that does not match is given up at once instead of
# being tried again with fewer digits, so a text of any length costs linear time.
_NUMERIC = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def with_coerced_age(
    df: DataFrame, text_col: str = "age", age_col: str = "age", raw_col: str = "age_raw"
) -> DataFrame:
    """``df`` with ``age_col`` (BIGINT) and ``raw_col`` (text) typed from ``text_col``.

    Null text gives two nulls; otherwise exactly one of the pair is set and the
    raw column holds the text untouched. When ``age_col`` is ``text_col`` the
    typed age replaces the text column in place.

    Each intermediate (sign, digits, exponent, shift) is its own column of one
    of four projections, computed once per row: written as one nested
    expression, the shared pieces would be re-evaluated at every place they
    occur.
    """
    keep = [F.col(c) for c in df.columns if c not in (age_col, raw_col) or c == text_col]
    text = F.col(text_col)
    t = F.btrim(text, F.lit(_EDGE_SPACE))
    # Stage 1: the trimmed text split into sign, integer digits, fraction and exponent.
    parts = df.select(
        *keep,
        t.rlike(_NUMERIC).alias("_ok"),
        (F.substring(t, 1, 1) == F.lit("-")).alias("_neg"),
        F.regexp_extract(t, r"^[+-]?([0-9]*)", 1).alias("_int"),
        F.regexp_extract(t, r"^[+-]?[0-9]*\.?([0-9]*)", 1).alias("_frac"),
        F.regexp_extract(t, r"[eE]([+-]?[0-9]++)\z", 1).alias("_exp"),
    )
    # Stage 2: significant digits and the exponent as a number. Exponents beyond
    # nine digits overflow any BIGINT or leave a fraction.
    exp_small = F.length(F.regexp_replace("_exp", r"^[+-]?0*", "")) <= 9
    numbers = parts.select(
        *keep, "_ok", "_neg", "_frac",
        F.ltrim(F.concat("_int", "_frac"), F.lit("0")).alias("_digits"),
        F.when(F.col("_exp") == "", F.lit(0)).when(exp_small, F.col("_exp").try_cast("int")).alias("_e"),
    )
    # Stage 3: trailing zeros move into the exponent.
    core = F.rtrim("_digits", F.lit("0"))
    shifted = numbers.select(
        *keep, "_ok", "_neg", "_digits", "_e", core.alias("_core"),
        (F.col("_e").cast("long") - F.length("_frac") + (F.length("_digits") - F.length(core))).alias("_shift"),
    )
    # Stage 4: write the value out as plain digits when whole and at most 19 digits long.
    padded = F.concat(
        F.when(F.col("_neg"), F.lit("-")).otherwise(F.lit("")),
        F.col("_core"),
        F.repeat(F.lit("0"), F.least(F.greatest(F.col("_shift"), F.lit(0)), F.lit(19)).cast("int")),
    )
    fits = F.col("_e").isNotNull() & (F.col("_shift") >= 0) & (F.length("_core") + F.col("_shift") <= 19)
    age = (
        F.when(text.isNull() | ~F.col("_ok"), F.lit(None).cast("long"))
        .when(F.col("_digits") == "", F.lit(0).cast("long"))
        .when(fits, padded.try_cast("long"))
    )
    typed = shifted.select(*keep, age.alias("_age"))
    out = [c for c in df.columns if c not in (age_col, raw_col)]
    raw = F.when(text.isNotNull() & F.col("_age").isNull(), text)
    return typed.select(*out, F.col("_age").alias(age_col), raw.alias(raw_col))


def age_shown(age: Column | str = "age", age_raw: Column | str = "age_raw") -> Column:
    """The age as pages show it: decimal text of ``age``, else ``age_raw``."""
    age_col = F.col(age) if isinstance(age, str) else age
    raw_col = F.col(age_raw) if isinstance(age_raw, str) else age_raw
    return F.coalesce(age_col.cast("string"), raw_col)
