"""Audits of collector compliance with the API's rate limit, monthly quota and retry policy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import epoch_micros
from tidemark.operators.ranges import with_running_totals
from tidemark.plans.ingest.pages import (
    CALL,
    HTTP_OK,
    HTTP_THROTTLED,
    PAGE,
    is_retryable,
)

# API usage limits, and the initial and maximum retry backoff.
CALLS_PER_MINUTE = 5
CALLS_PER_MONTH = 10_000
MAX_ATTEMPTS = 5
FIRST_BACKOFF_SECONDS = 15
MAX_BACKOFF_SECONDS = 120

_MINUTE_MICROS = 60_000_000


def compute_quota_usage(
    responses: DataFrame, quota: int = CALLS_PER_MONTH
) -> DataFrame:
    """Track daily calls against the monthly ``quota`` and project the month-end total.

    ``wasted_calls`` counts calls without an HTTP 200 response. The projection extrapolates the
    average daily call rate since the month's first logged day.
    """
    call_date = F.col("call_date")
    mtd_window = Window.partitionBy(F.trunc(call_date, "month")).orderBy(call_date)
    mtd_calls = F.sum("calls").over(mtd_window)
    daily_rate = mtd_calls / (
        F.datediff(call_date, F.min(call_date).over(mtd_window)) + 1
    )
    return (
        _deduplicate_calls(responses)
        .groupBy(F.col("received_at").cast("date").alias("call_date"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(~F.col("status").eqNullSafe(HTTP_OK)).alias("wasted_calls"),
        )
        .withColumns(
            {
                "month_to_date": mtd_calls,
                "share_of_quota": mtd_calls / quota,
                "projected_calls": mtd_calls
                + daily_rate * F.datediff(F.last_day(call_date), call_date),
            }
        )
        .withColumn("will_exceed", F.col("projected_calls") > quota)
    )


def audit_retries(responses: DataFrame) -> DataFrame:
    """Check each retry against the retry policy, which uses capped exponential backoff.

    ``verdict`` is the first match of: ``unlogged`` (the previous attempt is not in the log),
    ``needless`` (the previous status is not retryable), ``too_many``, ``too_early`` or ``ok``.
    """
    calls = _deduplicate_calls(responses).withColumn(
        "at", epoch_micros(F.col("received_at"))
    )
    attempt = F.col("attempt")
    previous_status = F.col("previous_status")
    previous_attempts = calls.select(
        *PAGE,
        F.try_add(attempt, F.lit(1)).alias("attempt"),
        F.col("status").alias("previous_status"),
        F.col("at").alias("previous_at"),
    )
    waited_seconds = (F.col("at") - F.col("previous_at")) / 1e6
    backoff = F.least(
        FIRST_BACKOFF_SECONDS * F.pow(2, attempt - 2), F.lit(MAX_BACKOFF_SECONDS)
    )
    verdict = (
        F.when(waited_seconds.isNull(), "unlogged")
        .when(previous_status.isNull() | ~is_retryable(previous_status), "needless")
        .when(attempt > MAX_ATTEMPTS, "too_many")
        .when(waited_seconds < backoff, "too_early")
        .otherwise("ok")
    )
    return (
        calls.where(attempt > 1)
        .join(previous_attempts, CALL, "left")
        .select(
            *CALL,
            previous_status,
            waited_seconds.alias("waited_seconds"),
            backoff.alias("backoff_seconds"),
            verdict.alias("verdict"),
        )
    )


def audit_rate_limit(responses: DataFrame, limit: int = CALLS_PER_MINUTE) -> DataFrame:
    """Report each run's calls, retries, peak calls in any 60 seconds and minimum gap between calls.

    Events are range-partitioned evenly, so long runs and bursts do not cause task skew.
    """
    timeline = with_running_totals(
        _aggregate_call_events(responses),
        ["at"],
        sums=["load"],
        minima=["negated_call"],
        within=["run_id"],
    )
    micros_since_last_call = F.col("at") + F.col("negated_call_so_far")
    gap_micros = F.when(F.col("calls") > 1, 0).otherwise(micros_since_last_call)
    return (
        timeline.where(F.col("calls") > 0)
        .groupBy("run_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("calls", "retries", "throttled")],
            F.max("load_so_far").alias("peak_per_minute"),
            (F.max("load_so_far") > limit).alias("over_limit"),
            (F.min(gap_micros) / 1e6).alias("min_gap_seconds"),
        )
    )


def _deduplicate_calls(responses: DataFrame) -> DataFrame:
    """Return the distinct calls without their payloads."""
    return responses.select(*CALL, "status", "received_at").distinct()


def _aggregate_call_events(responses: DataFrame) -> DataFrame:
    """Explode calls into sweep-line events and aggregate them by run and timestamp.

    Each call increments ``load`` and decrements it 60 seconds later. A third event, one microsecond
    after the call, holds its negated timestamp so that a running minimum finds the previous call.
    """
    called_at = epoch_micros(F.col("received_at"))
    delay = F.col("delay")
    is_call = delay == 0
    return (
        _deduplicate_calls(responses)
        .withColumn("delay", F.explode(F.lit([0, 1, _MINUTE_MICROS])))
        .groupBy("run_id", (called_at + delay).alias("at"))
        .agg(
            F.count_if(is_call).alias("calls"),
            F.count_if(is_call & (F.col("attempt") > 1)).alias("retries"),
            F.count_if(is_call & (F.col("status") == HTTP_THROTTLED)).alias(
                "throttled"
            ),
            (F.count_if(is_call) - F.count_if(delay == _MINUTE_MICROS)).alias("load"),
            F.min(F.when(delay == 1, -called_at)).alias("negated_call"),
        )
    )
