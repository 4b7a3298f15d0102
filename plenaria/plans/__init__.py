"""Batch jobs that chain operators, persist the results and report on each run."""
