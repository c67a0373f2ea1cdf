"""Compositions of operators into the panel's jobs."""
