"""DataFrame-to-DataFrame operators: filters, cleaning, periods, counts, shares, histograms, orderings."""

from tollboard.operators.cleaning import clean_records
from tollboard.operators.counts import compare_counts, count_by
from tollboard.operators.filters import drop_incomplete, filter_after_year, filter_year_pair, select_year
from tollboard.operators.histograms import compare_histograms, histogram, histogram_bins
from tollboard.operators.ordering import order_by_count, order_by_key, order_by_list, with_ordinal
from tollboard.operators.periods import resolve_years, year_bounds
from tollboard.operators.shares import compare_shares, percent_table, share_by

__all__ = [
    "clean_records",
    "compare_counts",
    "compare_histograms",
    "compare_shares",
    "count_by",
    "drop_incomplete",
    "filter_after_year",
    "filter_year_pair",
    "histogram",
    "histogram_bins",
    "order_by_count",
    "order_by_key",
    "order_by_list",
    "percent_table",
    "resolve_years",
    "select_year",
    "share_by",
    "with_ordinal",
    "year_bounds",
]
