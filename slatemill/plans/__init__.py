"""Schedulable jobs that connect operators and models to storage."""
