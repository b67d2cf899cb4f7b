"""Data sources and sinks: CSV files, catalog tables, materialized results and the warehouse."""
