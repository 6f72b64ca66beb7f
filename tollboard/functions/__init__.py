"""Column expressions: clock splitting, category relabelling and percentage shares."""

from tollboard.functions.categories import any_flag, collapse_categories
from tollboard.functions.clock import extract_hour, extract_minutes, parse_int
from tollboard.functions.percent import percent_label

__all__ = [
    "any_flag",
    "collapse_categories",
    "extract_hour",
    "extract_minutes",
    "parse_int",
    "percent_label",
]
