"""Feed tests with hand-computed expected values. All wallets and validators are synthetic."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import (
    at,
    bronze_file,
    day,
    append_rows,
    envelope,
    pool,
    record,
    table,
    transfer,
    write_bronze,
)
from tidemark import cli
from tidemark.plans.alerts.outbox import BULLETIN, DIGEST, NO_ALERTS_MESSAGE
from tidemark.plans.feeds import alerts, history
from tidemark.plans.staging.models import YIELDS
from tidemark.plans.staging.stage import stage
from tidemark.sources.store import TableStore

STORED_TRANSFER = transfer("owner", "exchange", at(5), 60 * 10**9) | {"transfer_id": 1}
API_TRANSFER = {
    "timestamp": str(at(5, 1)),
    "from": {"ss58": "owner"},
    "to_coldkey": "exchange",
}
VALIDATOR_YIELD_RECORD = {"netuid": 1, "hotkey": "v", "apy": 2.5}
FILES = [
    bronze_file(
        "transfers",
        "a",
        envelope([API_TRANSFER | {"id": n, "amount": "5e10"} for n in (1, 2)]),
    ),
    bronze_file(
        "transfers",
        "b",
        envelope([API_TRANSFER | {"transfer_id": "2", "amount_rao": 9e12}]),
    ),
    bronze_file("validator_yield", "a", envelope([VALIDATOR_YIELD_RECORD], at(7))),
    bronze_file(
        "dereg_ranking", "a", envelope([{"netuid": 2, "standing": "3"}], at(7))
    ),
    bronze_file("pools", "a", envelope([{"netuid": 1, "price": 1}], at(7))),
]


@pytest.fixture
def data_dir(tmp_path):
    tables = {
        "pool_snapshots": [pool(1, at(d), 4.0) for d in range(8)]
        + [pool(2, at(3), 9.0)],
        "subnet_snapshots": [
            record(1, at(0), subnet_name="One", owner_coldkey="owner")
        ],
        "validator_yields": [record(1, at(7), validator_hotkey="v", apy=0.5)] * 2,
        "dereg_standings": [record(2, at(7), is_immune=True)],
        "transfers": [STORED_TRANSFER, STORED_TRANSFER],
        "exchange_wallets": [{"coldkey": "exchange"}],
    }
    for name, rows in tables.items():
        append_rows(tmp_path / "data", name, rows)
    return str(tmp_path / "data")


def test_staging_requires_non_empty_string_hotkey_and_preserves_zero_apy(spark):
    records = [
        {"netuid": 1, "hotkey": {"ss58": ""}, "validator_hotkey": " A", "apy": 0}
        | {"apy_percentage": 5},
        {
            "netuid": 1,
            "validator_hotkey": 7,
            "hotkey": "b",
            "apy": "N/A",
            "apy_percentage": "50",
        },
        {"netuid": 1, "hotkey": {"hex": "0x"}},
    ]
    file = bronze_file("validator_yield", "a", envelope(records))
    files = table(spark, "bronze_feed_files", [file])
    staged = stage(files, YIELDS).select("validator_hotkey", "apy")
    assert staged.collect() == [(" A", 0), ("b", 0.5)]


def test_merge_deduplicates_transfers_regardless_of_file_order(
    spark, data_dir, tmp_path
):
    root = str(tmp_path / "feeds")
    history.initialize_feed_tables(history.read_feeds(spark, data_dir), root)
    history.merge_feeds(table(spark, "bronze_files", FILES[1:3]), root)
    cli_args = [
        "--data",
        data_dir,
        "--bronze",
        write_bronze(tmp_path, FILES),
        "--output",
        root,
    ]
    for _ in range(2):
        assert cli.main(["merge-feed-history", *cli_args]) == 0

    store = TableStore(spark, root)
    assert store.version == 3
    assert_same_rows(
        history.compute_daily_totals(store),
        [
            ("transfers", day(5), 2, 1, 110.0),
            ("validator_yields", day(7), 2, 1, 3.0),
            ("dereg_standings", day(7), 2, 1, 3.0),
        ],
    )


def test_alerts_are_formatted_and_overwritten_on_rerun(spark, data_dir, tmp_path):
    bronze_root = write_bronze(tmp_path, FILES)
    outbox_root = str(tmp_path / "outbox")
    alerts.raise_feed_alerts(
        spark, data_dir, [bronze_root], outbox_root, alerts.FeedThresholds(3, 110, 0)
    )
    assert TableStore(spark, outbox_root).read(BULLETIN).collect() == [
        (NO_ALERTS_MESSAGE,)
    ]

    cli_args = ["--data", data_dir, "--bronze", bronze_root, "--output", outbox_root]
    assert cli.main(["feed-alerts", *cli_args]) == 0
    expected = [
        "- **SN1** (One): yield trap: validator v on 2026-03-09 advertises 250% APY"
        " in a falling token",
        "- **SN1** (One): owner sell: wallet owner on 2026-03-07 sent 110 TAO to exchanges",
        "- **SN1** (One): dereg feed: at risk by proxy on 2026-03-09, rank #1",
        "- **SN2** (unnamed): dereg feed: at risk by feed on 2026-03-05, rank #1",
    ]
    store = TableStore(spark, outbox_root)
    assert [row.value for row in store.read(BULLETIN).collect()] == expected
    assert store.read(DIGEST).first().content.splitlines()[1:] == expected
