"""Structured Streaming jobs: running scorecards, arrival monitoring and
incremental workbook ingest, each restartable from its checkpoint."""
