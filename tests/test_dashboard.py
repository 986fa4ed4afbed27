"""Tests for the dashboard export and subnet page lookups."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import (
    at,
    bronze_file,
    day,
    envelope,
    history,
    pool,
    write_bronze,
)
from tidemark.plans.dashboard.datasets import subnet_filter, kpis, screener
from tidemark.plans.dashboard.export import MANIFEST, export_dashboard, read_subnet_page
from tidemark.plans.gold.build import DAILY, LATEST, build_gold, publish_gold


def test_builds_index_page_from_bronze_json(spark, tmp_path):
    def make_file(endpoint_name, day_number, make_fields):
        records = [{"netuid": netuid} | make_fields(netuid) for netuid in (1, 3, 64)]
        return bronze_file(
            endpoint_name, "run", envelope(records, at(day_number, 5)), day_number
        )

    files = [
        make_file("pools", 0, lambda n: {"price": str(n * 0.01)}),
        make_file(
            "pools",
            1,
            lambda n: {"price": str(n * 0.0105), "market_cap": str(n * 15 * 10**13)},
        ),
        make_file("tao_flow", 1, lambda n: {"net_tao_flow": str((n - 2) * 10**12)}),
        make_file("subnets", 1, lambda n: {"emission": n * 0.02}),
    ]
    gold = build_gold(spark, write_bronze(tmp_path, files), str(tmp_path / "gold"))

    assert gold.read(DAILY).count() == 6
    assert kpis(gold.read(LATEST)).first() == (3, 10_200_000, 62_000, 2)
    columns = ("position", "subnet", "absorption_ratio", "dereg_risk_rank")
    assert_same_rows(
        screener(gold.read(LATEST)).select(*columns),
        [
            (1, "SN64", 6.4070767196, 3),
            (2, "SN3", 2.2045855379, 2),
            (3, "SN1", -6.6137566138, 1),
        ],
    )


def test_export_overwrites_all_pages(spark, tmp_path):
    gold_root = str(tmp_path / "gold")
    output_root = str(tmp_path / "export")
    for netuids in ([1, 2], [2]):
        pools = [pool(netuid, at(d), float(d)) for netuid in netuids for d in (0, 3)]
        publish_gold(history(spark, pools), gold_root)
        export = export_dashboard(spark, gold_root, output_root, today=day(93))

    manifest = {
        (row.page, row.dataset): row.row_count
        for row in export.read(MANIFEST).collect()
    }
    assert {page for page, _ in manifest} == {"index", "subnets/2"}
    assert manifest["index", "emission_trend"] == 1

    header, series = read_subnet_page(spark, output_root, 2)
    assert header.first().as_of_date == day(3)
    assert [row.alpha_price_tao for row in series.collect()] == [0.0, 3.0]
    assert all(df.isEmpty() for df in read_subnet_page(spark, output_root, 1))


@pytest.mark.parametrize("netuid", ["7", "7 OR true", 7.0, True, None])
def test_subnet_filter_rejects_non_integer_netuid(spark, netuid):
    with pytest.raises(TypeError):
        subnet_filter(netuid)
