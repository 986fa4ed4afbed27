"""Operational reports for the collectors: failed fetches, failure reasons and resume points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.ingest.pages import FETCH, PAGE, join_walked, walk_ends


def summarize_runs(runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """Summarize each run: endpoints targeted, landed and failed, records landed, and exit code."""
    landed = F.col("landed")
    # The collected list is bounded: a run has at most one fetch per registered endpoint.
    failed_names = F.sort_array(F.collect_list(F.when(~landed, F.col("endpoint_name"))))
    return (
        runs.select("run_id", "cadence")
        .join(fetches, "run_id", "left")
        .groupBy("run_id", "cadence")
        .agg(
            F.count("endpoint_name").alias("targets"),
            F.count_if(landed).alias("landed"),
            F.count_if(~landed).alias("failures"),
            F.sum(F.when(landed, F.col("row_count")).otherwise(0)).alias("records"),
            F.array_join(failed_names, ",").alias("failed_names"),
        )
        .withColumn("exit_code", (F.col("failures") > 0).cast("int"))
    )


def build_resume_plan(fetches: DataFrame) -> DataFrame:
    """Return the failed fetches with the page to resume from and the failure reason."""
    return fetches.where(~F.col("landed")).select(
        *FETCH,
        F.col("last_page").alias("resume_page"),
        F.col("row_count").alias("records_held"),
        F.col("last_outcome").alias("reason"),
        F.col("last_attempts").alias("attempts"),
    )


def audit_pages(pages: DataFrame) -> DataFrame:
    """Report each logged page's outcome and whether pagination from page 1 would reach it."""
    fetches = walk_ends(pages).select(*FETCH, F.col("stop.page").alias("last_page"))
    is_reachable = F.col("last_page").isNotNull().alias("reached")
    return join_walked(fetches, pages.where(F.col("attempts") > 0), "right").select(
        *PAGE, "attempts", "outcome", "record_count", "basis", "has_next", is_reachable
    )
