"""Batch pipelines, organized by domain.

In each subpackage, ``queries`` holds entry points of the form ``(spark, data_dir) -> DataFrame``,
and ``sql`` holds the equivalent DuckDB SQL that the tests use as a reference.
"""
