"""Datasets for the dashboard's index page and per-subnet pages."""
