"""Data quality tests, profiling, monitoring and reconciliation."""
