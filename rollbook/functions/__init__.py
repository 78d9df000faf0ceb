"""Column expressions shared by the operators."""

from rollbook.functions.age import age_shown, with_coerced_age
from rollbook.functions.fields import all_present, all_present_nonempty, form_field
from rollbook.functions.text import fold_ascii, name_matches, term_regex

__all__ = [
    "age_shown",
    "all_present",
    "all_present_nonempty",
    "with_coerced_age",
    "fold_ascii",
    "form_field",
    "name_matches",
    "term_regex",
]
