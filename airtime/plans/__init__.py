"""Compositions of operators into the report and its bulk jobs."""
