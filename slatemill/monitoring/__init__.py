"""Monitoring metrics for data drift, served recommendations and user feedback."""
