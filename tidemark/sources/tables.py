"""Input tables, read with explicit schemas from ``<data_dir>/<name>.parquet``.

Timestamps are timezone-naive UTC. In the history tables, ``record_id`` is a load sequence number
that breaks timestamp ties. Rows may be delivered more than once; rows sharing an id are duplicates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

_BRONZE_FILES_SCHEMA = "object_key string, endpoint_name string, dt date, landed_at timestamp_ntz, body string"

SCHEMAS = {
    "endpoints": """
        endpoint_name string, path string, paginated boolean, params string, enabled boolean,
        cadence string""",
    "ingest_runs": """
        run_id string, started_at timestamp_ntz, cadence string, only_names array<string>""",
    "api_responses": """
        run_id string, endpoint_name string, page int, attempt int, status int,
        received_at timestamp_ntz, payload string""",
    "bronze_files": _BRONZE_FILES_SCHEMA,
    "bronze_feed_files": _BRONZE_FILES_SCHEMA,
    "pool_snapshots": """
        record_id bigint, netuid bigint, snapshot_at timestamp_ntz, block_number bigint,
        alpha_price_tao double, root_prop double, fear_greed double, tao_reserve double,
        alpha_reserve double, alpha_outstanding double, market_cap_tao double, volume_tao double,
        fetched_at timestamp_ntz""",
    "flow_records": """
        record_id bigint, netuid bigint, flow_at timestamp_ntz, net_flow_tao double,
        inflow_tao double, outflow_tao double, fetched_at timestamp_ntz""",
    "subnet_snapshots": """
        record_id bigint, netuid bigint, subnet_name string, owner_coldkey string,
        registered_at timestamp_ntz, registration_block bigint, emission_share double,
        emission_enabled boolean, fetched_at timestamp_ntz""",
    "validator_yields": """
        record_id bigint, netuid bigint, validator_hotkey string, stake_alpha double, apy double,
        fetched_at timestamp_ntz""",
    "dereg_standings": """
        record_id bigint, netuid bigint, standing double, is_immune boolean,
        fetched_at timestamp_ntz""",
    "transfers": """
        transfer_id bigint, transferred_at timestamp_ntz, block_number bigint, from_coldkey string,
        to_coldkey string, amount_rao bigint""",
    "exchange_wallets": "coldkey string, exchange_name string",
}

CALL_LOG_TABLES = ("ingest_runs", "endpoints", "api_responses")
HISTORY_TABLES = ("pool_snapshots", "flow_records", "subnet_snapshots")
STORED_LOAD_ORDER = ("record_id",)


@dataclass(frozen=True)
class History:
    """The three typed datasets that the gold layer is built from.

    Attributes:
        pools: point-in-time snapshots of each subnet's pool.
        flows: TAO inflows and outflows per subnet.
        attributes: each subnet's name, owner and emission at fetch time.
        load_order: tie-breaker columns for equal timestamps; the highest value takes precedence.
    """

    pools: DataFrame
    flows: DataFrame
    attributes: DataFrame
    load_order: tuple[str, ...] = STORED_LOAD_ORDER

    def where(self, condition: Column) -> "History":
        """Filter all three DataFrames by a condition on their shared columns."""
        return History(
            self.pools.where(condition),
            self.flows.where(condition),
            self.attributes.where(condition),
            self.load_order,
        )


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_history(spark: SparkSession, data_dir: str) -> History:
    """Read the stored history of pools, flows and attributes."""
    return History(*read_tables(spark, data_dir, *HISTORY_TABLES))


def stream_tables(
    spark: SparkSession, data_dir: str, *names: str, files_per_batch: int | None = None
) -> list[DataFrame]:
    """Read input tables as streams, with at most ``files_per_batch`` new files per micro-batch."""
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    return [
        spark.readStream.schema(SCHEMAS[name])
        .options(**file_stream_options(files_per_batch))
        .parquet(table_path(data_dir, "{" + name + "}"))
        for name in names
    ]


def file_stream_options(files_per_batch: int | None) -> dict[str, str | int]:
    """Return file stream options that pick up every new file, regardless of age.

    By default, Spark skips files more than a week older than the newest file it has seen.
    """
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return {"maxFileAge": "36500d", **rate_limit}
