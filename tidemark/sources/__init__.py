"""Readers and writers: input tables, bronze files, published tables and scratch space."""
