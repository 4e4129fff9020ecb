"""Data quality: raw table profiling, rejected rows and reconciliation checks."""
