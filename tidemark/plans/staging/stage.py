"""Apply staging models to bronze files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.json_values import json_string
from tidemark.plans.staging.models import GOLD_MODELS, SourceField, StagingModel
from tidemark.sources.envelopes import explode_records
from tidemark.sources.scratch import materialize, materialize_partitioned
from tidemark.sources.store import Table, TableStore
from tidemark.sources.tables import History

log = logging.getLogger(__name__)

STAGED_LOAD_ORDER = ("object_key", "position")
NULL_RATE_DRIFT_THRESHOLD = 0.5
UNREADABLE_FILES = Table("unreadable_files")


@dataclass(frozen=True)
class StagedBronze:
    """Staged records and unreadable files from a single bronze scan.

    Attributes:
        rows: materialized output of :func:`parse_records`.
        unreadable: rows for unreadable files, if stored separately from ``rows``.
    """

    rows: DataFrame
    unreadable: DataFrame | None = None

    def records(self, model: StagingModel) -> DataFrame:
        """Return the staged records for one model."""
        return _select_valid_records(
            self.rows.where(F.col("endpoint_name") == model.endpoint_name), model
        )

    def history(self) -> History:
        """Return the input records for the gold layer."""
        return History(*map(self.records, GOLD_MODELS), load_order=STAGED_LOAD_ORDER)

    def unreadable_files(self) -> DataFrame:
        """Return the files that are not a single valid JSON object, with their raw bodies."""
        body = F.col("unreadable_body")
        df = self.rows if self.unreadable is None else self.unreadable
        return df.where(body.isNotNull()).select(
            "object_key", "endpoint_name", "dt", body.alias("body")
        )

    def set_unreadable_aside(self, store: TableStore) -> None:
        """Quarantine unreadable files in the ``UNREADABLE_FILES`` table and log their count."""
        if count := self.unreadable_files().count():
            log.warning("%d unreadable bronze files were set aside", count)
        if count or UNREADABLE_FILES not in store:
            store.append(UNREADABLE_FILES, self.unreadable_files())


def stage(bronze: DataFrame, model: StagingModel) -> DataFrame:
    """Return one typed row per record whose required columns are non-null. Keeps duplicates."""
    return _select_valid_records(parse_bronze_files(bronze, [model]), model)


def first_deliveries(transfers: DataFrame) -> DataFrame:
    """Deduplicate transfers, keeping the first in load order and counting ``deliveries``.

    Rows with a null ``object_key`` sort first. Results can be unioned and passed in again for
    incremental aggregation.
    """
    if "deliveries" not in transfers.columns:
        transfers = transfers.withColumn("deliveries", F.lit(1))
    payload = F.struct(*transfers.drop("transfer_id", "deliveries").columns)
    first_delivery = F.min_by(payload, F.struct(*STAGED_LOAD_ORDER)).alias("first")
    deduplicated_df = transfers.groupBy("transfer_id").agg(
        first_delivery, F.sum("deliveries").alias("deliveries")
    )
    return deduplicated_df.select("transfer_id", "first.*", "deliveries")


def stage_as_view(bronze: DataFrame, model: StagingModel) -> DataFrame:
    """Stage one model and register the result as a temp view named ``model.view_name``."""
    staged_df = stage(bronze, model)
    staged_df.createOrReplaceTempView(model.view_name)
    return staged_df


def stage_once(
    bronze: DataFrame,
    models: Sequence[StagingModel] = GOLD_MODELS,
    *,
    apart: bool = False,
) -> StagedBronze:
    """Parse and materialize bronze once, for jobs that reuse records or need unreadable files.

    With ``apart``, the output is partitioned by endpoint and readability. This writes more files
    but enables partition pruning on read.
    """
    parsed_df = parse_bronze_files(bronze, models)
    if not apart:
        return StagedBronze(materialize(parsed_df))
    flagged_df = parsed_df.withColumn("readable", F.col("unreadable_body").isNull())
    materialized_df = materialize_partitioned(
        flagged_df, ["endpoint_name", "readable"], groups=2 * len(models)
    )
    return StagedBronze(
        materialized_df.where("readable"), materialized_df.where("NOT readable")
    )


def compute_null_rates(
    bronze: DataFrame, drift_threshold: float = NULL_RATE_DRIFT_THRESHOLD
) -> DataFrame:
    """Return each measure's daily null rate, flagging increases of at least ``drift_threshold``.

    This detects schema drift: a renamed source field doesn't fail staging, but its null rate spikes.
    """
    group_keys = ["endpoint_name", "dt"]
    null_counts = {
        name: F.when(
            F.col("endpoint_name") == model.endpoint_name, F.count("*") - F.count(name)
        )
        for model in GOLD_MODELS
        for name in model.measures
    }
    window = Window.partitionBy("endpoint_name", "column_name").orderBy("dt")
    rate_increase = F.col("null_rate") - F.col("previous_rate")
    return (
        parse_bronze_files(bronze, GOLD_MODELS)
        .where(F.col("netuid").isNotNull())
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("staged_rows"),
            *[null_counts[name].alias(name) for name in null_counts],
        )
        .unpivot(
            [*group_keys, "staged_rows"], list(null_counts), "column_name", "null_rows"
        )
        .where(F.col("null_rows").isNotNull())
        .select(*group_keys, "column_name", "staged_rows", "null_rows")
        .withColumn("null_rate", F.col("null_rows") / F.col("staged_rows"))
        .withColumn("previous_rate", F.lag("null_rate").over(window))
        .withColumn(
            "drifted", F.coalesce(rate_increase >= drift_threshold, F.lit(False))
        )
    )


def matches_model_endpoints(models: Sequence[StagingModel]) -> Column:
    """Return a predicate matching files or records from the endpoints of ``models``."""
    return F.col("endpoint_name").isin([model.endpoint_name for model in models])


def get_record_type(models: Sequence[StagingModel]) -> str:
    """Return the record schema as DDL: variant for nested or type-checked fields, else string."""
    fields = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in _get_field_types(models).items()
    )
    return f"struct<{fields}>"


def parse_bronze_files(bronze: DataFrame, models: Sequence[StagingModel]) -> DataFrame:
    """Apply :func:`parse_records` to the files of all ``models`` in a single bronze scan."""
    files_df = bronze.where(matches_model_endpoints(models))
    return parse_records(explode_records(files_df, get_record_type(models)), models)


def parse_records(records_df: DataFrame, models: Sequence[StagingModel]) -> DataFrame:
    """Parse each ``record`` (see :func:`get_record_type`) into the typed columns of all ``models``.

    All rows are preserved, including those for unreadable files. Models that share a column must
    parse it the same way.
    """
    record = F.col("record")
    field_types = _get_field_types(models)

    def extract_string(source: SourceField) -> Column:
        name = source.path.partition(".")[0]
        if field_types[name] == "string":
            return record[name]
        json_path = "$" + source.path.removeprefix(name)
        if source.strings_only:
            return json_string(F.try_variant_get(record[name], json_path, "variant"))
        return F.try_variant_get(record[name], json_path, "string")

    columns = {}
    for model in models:
        for name, sources in model.columns.items():
            if name not in columns:
                candidates = [source.read(extract_string(source)) for source in sources]
                fallback = ["fetched_at"] if name == model.event_time else []
                columns[name] = F.coalesce(*candidates, *fallback)
    return records_df.withColumns(columns).select(
        *STAGED_LOAD_ORDER,
        "endpoint_name",
        "dt",
        "unreadable_body",
        *columns,
        "fetched_at",
    )


def _get_field_types(models: Sequence[StagingModel]) -> dict[str, str]:
    column_sources = [sources for model in models for sources in model.columns.values()]
    sources = [source for alternatives in column_sources for source in alternatives]
    variant_paths = [
        source.path for source in sources if source.strings_only or "." in source.path
    ]
    top_level_types = {
        source.path: "string" for source in sources if "." not in source.path
    }
    return top_level_types | {
        path.partition(".")[0]: "variant" for path in variant_paths
    }


def _select_valid_records(df: DataFrame, model: StagingModel) -> DataFrame:
    for name in model.required:
        df = df.where(F.col(name).isNotNull())
    return df.select(*STAGED_LOAD_ORDER, *model.columns, "fetched_at")
