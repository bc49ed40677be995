"""The batch warehouse: extracts, staging, models, marts and the jobs that orchestrate them."""
