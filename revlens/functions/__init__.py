"""Column expressions shared by every job.

Each function takes and returns a ``Column`` built only from Spark's own
expressions, so it runs inside whole-stage code generation on the JVM.
"""

from revlens.functions.categories import category_tokens, distinct_category_tokens
from revlens.functions.lines import field, field_count, split_fields, strip_cr, text_after_field
from revlens.functions.numbers import float_text
from revlens.functions.places import located_in
from revlens.functions.ratings import RATING_PATTERN, valid_rating

__all__ = [
    "RATING_PATTERN",
    "category_tokens",
    "distinct_category_tokens",
    "field",
    "field_count",
    "float_text",
    "located_in",
    "split_fields",
    "strip_cr",
    "text_after_field",
    "valid_rating",
]
