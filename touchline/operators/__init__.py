"""Generic table operators: quality checks, profiling, version picking and sizing."""
