"""Batch reports, each a DataFrame plan with a `run_*` job that loads inputs from a data folder."""
