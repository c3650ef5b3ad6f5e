"""The warehouse jobs: ingest, staging, marts, checks, reports and profiling."""
