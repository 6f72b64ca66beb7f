"""tollboard: road-death statistics as Spark jobs.

Raw fatality records are cleaned once and turned into counts, percentage shares, fixed-width
histograms and two-year comparisons, published as report tables that can be refreshed in batch,
per delivered file, per user request or continuously with Structured Streaming.
"""

__version__ = "0.1.0"
