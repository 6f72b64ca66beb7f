"""Report plans: the named reports, the per-year summary and the bundle of all reports."""
