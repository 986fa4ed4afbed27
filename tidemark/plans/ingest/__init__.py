"""Ingestion of the API call log into bronze envelopes, and call log audits."""
