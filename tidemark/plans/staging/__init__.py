"""Parse bronze JSON into typed records. Schema drift yields nulls instead of failing the build."""
