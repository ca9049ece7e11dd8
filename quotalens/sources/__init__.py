"""Readers for the raw inputs: stored tables, CSV exports and uploaded workbooks."""
