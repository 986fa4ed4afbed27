"""Test owner sales and wallet graphs against hand-computed results. All wallets are synthetic."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import at, day, pool, record, table, transfer
from tidemark.plans.owners import sales, wallets
from tidemark.settings import RAO_PER_TAO

pytestmark = pytest.mark.usefixtures("many_partitions")


def wallet_tables(spark, payments, owners):
    """Build transfer, exchange and subnet tables from ``(from, to, time, TAO)`` and owner tuples."""
    transfers = [
        transfer(*payment[:3], payment[3] * RAO_PER_TAO) for payment in payments
    ]
    attributes = [
        record(netuid, time, owner_coldkey=owner) for netuid, time, owner in owners
    ]
    return (
        table(spark, "transfers", transfers + transfers[:1]),
        table(spark, "exchange_wallets", [{"coldkey": key} for key in ("X", "X", "Y")]),
        table(spark, "subnet_snapshots", attributes),
    )


def test_deposit_is_attributed_to_subnets_sender_owns_at_transfer_time(spark):
    owners = [
        (1, at(0), "ann"),
        *[(2, at(0), "ann"), (2, at(1, 9), None), (2, at(1, 15), "ann")],
        (3, at(1, 16), "ann"),
    ]
    payments = [
        ("ann", "X", at(1, 8), 60),
        ("ann", "Y", at(1, 9), 500),
        ("ann", "X", at(1, 15), 41),
        ("ann", "bob", at(1, 20), 900),
        ("ann", "X", at(2), 100),
    ]
    assert_same_rows(
        sales.find_owner_sales(*wallet_tables(spark, payments, owners)),
        [
            (1, "ann", day(1), 601.0, 3, 2, at(1, 8)),
            (2, "ann", day(1), 101.0, 2, 1, at(1, 8)),
        ],
    )


def test_price_impact_uses_valid_closes_regardless_of_date_gap(spark):
    tables = wallet_tables(spark, [("ann", "X", at(10), 5)], [(1, at(0), "ann")])
    prices = [(1, 2.0), (9, 0.0), (10, 9.0), (16, 9.0), (17, None), (40, 1.0)]
    pools = [
        pool(1, at(day_offset), price, tao_reserve=50.0) for day_offset, price in prices
    ]

    sales_df = sales.find_owner_sales(*tables, threshold_tao=4.5)
    impact_df = sales.compute_price_impact(
        sales_df, table(spark, "pool_snapshots", pools)
    )
    assert_same_rows(
        impact_df, [(1, "ann", day(10), 5.0, day(1), 2.0, day(40), 1.0, -0.5, 0.1)]
    )


def test_wallet_graph_uses_only_large_transfers_and_does_not_cluster_via_exchanges(
    spark,
):
    large_edges = [("ann", "bob"), ("bob", "Y"), ("cat", "Y"), ("X", "dan")]
    payments = [(*edge, at(0), 101) for edge in large_edges] + [
        ("dan", "ann", at(0), 100)
    ] * 2
    owners = [
        (netuid, at(0), owner)
        for netuid, owner in enumerate(["ann", "bob", "cat", "dan"])
    ]
    tables = wallet_tables(
        spark, payments, [*owners, (4, at(0), "X"), (5, at(0), None)]
    )

    assert_same_rows(
        wallets.trace_funds(*tables).drop("netuid"),
        [
            ("ann", 2, "Y"),
            ("bob", 1, "Y"),
            ("cat", 1, "Y"),
            ("dan", None, None),
            ("X", 0, "X"),
        ],
    )
    assert_same_rows(
        wallets.cluster_wallets(*tables).drop("netuid", "owner_coldkey"),
        [("ann", 2, 2), ("ann", 2, 2), ("cat", 1, 1), ("dan", 1, 1), ("X", 1, 1)],
    )
