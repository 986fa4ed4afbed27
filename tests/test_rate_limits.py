"""Test the API rate limit audit against hand-computed results."""

import datetime as dt

from tidemark.plans.ingest.limits import audit_rate_limit

CALLS_SCHEMA = "run_id string, endpoint_name string, page int, attempt int, status int"


def test_peak_rate_and_min_gap_when_burst_spans_partitions(spark, many_partitions):
    minute_micros = 60_000_000
    offsets_by_run = {
        "burst": [*range(0, 3000, 3), minute_micros],
        "single": [5],
        "spaced": [0, minute_micros, 2 * minute_micros + 1],
        "tied": [7, 7],
        "touching": [0, 1],
    }
    rows = [
        (
            run_id,
            "pools",
            page,
            1,
            200,
            dt.datetime(2026, 6, 16) + dt.timedelta(microseconds=offset),
        )
        for run_id, offsets in offsets_by_run.items()
        for page, offset in enumerate(offsets, 1)
    ]
    duplicated_df = spark.createDataFrame(
        rows * 2, f"{CALLS_SCHEMA}, received_at timestamp_ntz"
    )
    assert sorted(audit_rate_limit(duplicated_df).collect()) == [
        ("burst", 1001, 0, 0, 1000, True, 3e-6),
        ("single", 1, 0, 0, 1, False, None),
        ("spaced", 3, 0, 0, 1, False, 60.0),
        ("tied", 2, 0, 0, 2, False, 0.0),
        ("touching", 2, 0, 0, 2, False, 1e-6),
    ]
