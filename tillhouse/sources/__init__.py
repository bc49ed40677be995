"""Data sources and sinks: raw tables, databases, message logs and the data lake."""
