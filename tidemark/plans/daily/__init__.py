"""Scheduled daily and hourly pipelines."""
