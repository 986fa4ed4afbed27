"""Streaming jobs over the tables in ``data_dir``, each run until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.scratch import new_workspace_path
from tidemark.sources.store import TableStore
from tidemark.sources.tables import read_tables, stream_tables
from tidemark.streaming import flows, landing, owners
