"""Tests for the corpus operators. All texts, addresses and vectors built here are synthetic."""
