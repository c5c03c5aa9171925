"""Rerunnable batch jobs that read tables, compose operators and write the results."""
