"""Data quality reports: feed profiling, cleaning audits and reconciliation."""
