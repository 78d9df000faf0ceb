"""Name matching with the register's search rules.

A search term ``t`` finds a name when the name, with ASCII A-Z lowered, matches
``'%' + t + '%'`` (``t`` lowered the same way) as a LIKE pattern:

* ``%`` is any run of characters and ``_`` exactly one code point; both stay
  wildcards inside the term, so a plain ``contains`` would be wrong;
* only ASCII letters ignore case ('joão' finds 'João' but not 'JOÃO'), which is
  why neither ``lower`` nor ``ilike`` is used;
* the backslash is an ordinary character;
* nothing is trimmed or normalised, and a null or empty term matches every name.

Everything here is a built-in expression, so matching runs inside whole-stage
codegen and a literal term folds to a constant pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only letters whose case a search ignores.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(col: Column | str) -> Column:
    """Lower ASCII A-Z only; every other character is kept as it is."""
    return F.translate(col, ASCII_UPPER, ASCII_LOWER)


def fold_ascii_text(text: str) -> str:
    """Python twin of :func:`fold_ascii` for literal terms."""
    return text.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER))


def term_regex(term: Column) -> Column:
    """The regular expression that a search term stands for, for ASCII-folded names.

    Each part between ``%`` signs is an atomic group that takes the part's leftmost
    occurrence, so matching never backtracks and long names cost linear time.
    """
    folded = fold_ascii(F.coalesce(term, F.lit("")))
    quoted = F.regexp_replace(folded, r"([^%_\p{L}\p{N}])", r"\\$1")
    parts = F.regexp_replace(F.translate(quoted, "_", "."), "%+", ")(?>.*?")
    return F.concat(F.lit(r"(?s)\A(?>.*?"), parts, F.lit(")"))


def _segment_regex(segment: str) -> str:
    # '_' is any one code point; every other character is itself, written as a
    # code-point escape so no character can act as regex syntax.
    return "".join("." if c == "_" else f"\\x{{{ord(c):x}}}" for c in segment)


def term_predicate(folded: Column, term: str | None) -> Column:
    """Whether an ASCII-folded name matches a literal search term.

    ``'%' + t + '%'`` is a chain of fixed-length segments separated by ``%``.
    Taking the leftmost occurrence of each segment in turn is exact for such a
    chain. So:

    * no segment at all (empty term, only ``%``): every name;
    * segments of ``_`` only: the name is at least that many code points long;
    * one segment without ``_``: a plain ``contains``;
    * otherwise an anchored regex of atomic lazy segments, which never
      backtracks, so long names cost linear time (the regex LIKE itself builds
      can take quadratic time on them).
    """
    text = fold_ascii_text(term or "")
    segments = [seg for seg in text.split("%") if seg]
    if not segments:
        return F.lit(True)
    if all(set(seg) == {"_"} for seg in segments):
        return F.length(folded) >= F.lit(sum(len(seg) for seg in segments))
    if len(segments) == 1 and "_" not in segments[0]:
        return folded.contains(F.lit(segments[0]))
    regex = "(?s)\\A" + "".join(f"(?>.*?{_segment_regex(seg)})" for seg in segments)
    return folded.rlike(regex)


def name_matches(name: Column | str, term: Column | str | None) -> Column:
    """True where ``name`` is found by the search ``term`` (a literal or a column)."""
    if isinstance(term, Column):
        return F.rlike(fold_ascii(name), term_regex(term))
    return term_predicate(fold_ascii(name), term)
