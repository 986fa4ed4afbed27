"""Tidemark: a Spark lakehouse for daily subnet metrics.

API pages are landed as bronze JSON, staged into typed records and rolled up into two gold tables,
which feed alerts, a dashboard and forecasting models.
"""

__version__ = "0.1.0"
