"""Mappings from JSON fields to staged columns. When the API renames a field, add it here."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.casts import read_flag, read_integer, read_number, read_time
from tidemark.settings import RAO_PER_TAO

FieldParser = Callable[[Column], Column]


class SourceField(NamedTuple):
    """A JSON field's dot-separated path and the parser applied to its text.

    With ``strings_only``, non-string JSON values are treated as null.
    """

    path: str
    read: FieldParser
    strings_only: bool = False


@dataclass(frozen=True, eq=False)
class StagingModel:
    """The staging schema and field mappings for one endpoint.

    Attributes:
        endpoint_name: the bronze folder to read.
        view_name: the name of the SQL view that exposes the staged rows.
        columns: the source fields for each column; the first one that parses is used.
        event_time: the column that defaults to the envelope's ``fetched_at``, if any.
        measures: the columns whose null rate is monitored for schema drift.
        required: the columns that must be non-null, or the record is dropped.
    """

    endpoint_name: str
    view_name: str
    columns: Mapping[str, list[SourceField]]
    event_time: str | None
    measures: tuple[str, ...]
    required: tuple[str, ...] = ("netuid",)


def _source_fields(parser: FieldParser, *paths: str) -> list[SourceField]:
    return [SourceField(path, parser) for path in paths]


def _address_source_fields(*paths: str) -> list[SourceField]:
    return [SourceField(path, _parse_address, strings_only=True) for path in paths]


def _parse_address(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def _parse_text(text: Column) -> Column:
    return text


def _parse_rao_as_tao(text: Column) -> Column:
    return read_number(text) / RAO_PER_TAO


def _parse_percent(text: Column) -> Column:
    return read_number(text) / 100


# The field names that the API has used for each column, in order of preference.
POOLS = StagingModel(
    endpoint_name="pools",
    view_name="staged_pool_snapshots",
    columns={
        "netuid": _source_fields(read_integer, "netuid"),
        "snapshot_at": _source_fields(read_time, "timestamp"),
        "block_number": _source_fields(read_integer, "block_number"),
        "alpha_price_tao": _source_fields(read_number, "price"),
        "root_prop": _source_fields(read_number, "root_prop"),
        "fear_greed": _source_fields(
            read_number, "fear_and_greed_index", "fear_and_greed"
        ),
        "tao_reserve": _source_fields(_parse_rao_as_tao, "tao_in"),
        "alpha_reserve": _source_fields(_parse_rao_as_tao, "alpha_in"),
        "alpha_outstanding": _source_fields(_parse_rao_as_tao, "alpha_out"),
        "market_cap_tao": _source_fields(_parse_rao_as_tao, "market_cap"),
        "volume_tao": _source_fields(_parse_rao_as_tao, "total_volume"),
    },
    event_time="snapshot_at",
    measures=(
        "alpha_price_tao",
        "root_prop",
        "fear_greed",
        "tao_reserve",
        "alpha_reserve",
        "alpha_outstanding",
        "market_cap_tao",
        "volume_tao",
    ),
)

FLOWS = StagingModel(
    endpoint_name="tao_flow",
    view_name="staged_flow_records",
    columns={
        "netuid": _source_fields(read_integer, "netuid"),
        "flow_at": _source_fields(read_time, "timestamp", "date"),
        "net_flow_tao": _source_fields(
            _parse_rao_as_tao, "net_tao_flow", "tao_flow", "net_flow"
        ),
        "inflow_tao": _source_fields(_parse_rao_as_tao, "tao_in_flow", "buy_volume"),
        "outflow_tao": _source_fields(_parse_rao_as_tao, "tao_out_flow", "sell_volume"),
    },
    event_time="flow_at",
    measures=("net_flow_tao", "inflow_tao", "outflow_tao"),
)

SUBNETS = StagingModel(
    endpoint_name="subnets",
    view_name="staged_subnet_snapshots",
    columns={
        "netuid": _source_fields(read_integer, "netuid"),
        "subnet_name": _source_fields(
            _parse_text, "subnet_name", "name", "identity.subnet_name"
        ),
        "owner_coldkey": _source_fields(
            _parse_text, "owner.ss58", "owner_coldkey", "owner"
        ),
        "registered_at": _source_fields(read_time, "registered_at"),
        "registration_block": _source_fields(read_integer, "registration_block"),
        "emission_share": [
            SourceField("emission", read_number),
            SourceField("emission_percentage", _parse_percent),
        ],
        "emission_enabled": _source_fields(read_flag, "subnet_emission_enabled"),
    },
    event_time=None,
    measures=("subnet_name", "owner_coldkey", "emission_share", "emission_enabled"),
)

STANDINGS = StagingModel(
    endpoint_name="dereg_ranking",
    view_name="staged_dereg_standings",
    columns={
        "netuid": _source_fields(read_integer, "netuid"),
        "standing": _source_fields(read_number, "standing"),
        "is_immune": _source_fields(read_flag, "is_immune"),
    },
    event_time=None,
    measures=("standing", "is_immune"),
)

YIELDS = StagingModel(
    endpoint_name="validator_yield",
    view_name="staged_validator_yields",
    columns={
        "netuid": _source_fields(read_integer, "netuid"),
        "validator_hotkey": _address_source_fields(
            "hotkey.ss58", "validator_hotkey", "hotkey"
        ),
        "stake_alpha": _source_fields(_parse_rao_as_tao, "stake", "alpha_stake"),
        "apy": [
            SourceField("apy", read_number),
            SourceField("apy_percentage", _parse_percent),
        ],
    },
    event_time=None,
    measures=("stake_alpha", "apy"),
    required=("netuid", "validator_hotkey"),
)

TRANSFERS = StagingModel(
    endpoint_name="transfers",
    view_name="staged_transfers",
    columns={
        "transfer_id": _source_fields(read_integer, "id", "transfer_id"),
        "transferred_at": _source_fields(read_time, "timestamp"),
        "block_number": _source_fields(read_integer, "block_number"),
        "from_coldkey": _address_source_fields("from.ss58", "from_coldkey", "from"),
        "to_coldkey": _address_source_fields("to.ss58", "to_coldkey", "to"),
        "amount_rao": _source_fields(read_integer, "amount", "amount_rao"),
    },
    event_time="transferred_at",
    measures=("from_coldkey", "to_coldkey", "amount_rao"),
    required=("transfer_id", "transferred_at"),
)

GOLD_MODELS = (POOLS, FLOWS, SUBNETS)
FEED_MODELS = (YIELDS, STANDINGS, TRANSFERS)
GOLD_ENDPOINTS = tuple(model.endpoint_name for model in GOLD_MODELS)
FEED_ENDPOINTS = tuple(model.endpoint_name for model in FEED_MODELS)
