"""Test helpers for comparing results and generating input data."""
