"""Generate small input tables with frequent ties, nulls, duplicates and corrupt values.

All data is synthetic, including the wallets and the malformed JSON.
"""

import datetime as dt
import json
from collections.abc import Iterator
from random import Random

from tests.support import rows
from tests.support.rows import at

DAYS = range(-12, 64)
NETUIDS = (7, 0, -3, 2**40, *range(10, 20))
NAMES = (
    None,
    "",
    " padded ",
    "Alpha",
    "alpha",
    "two\nlines\n",
    "\U0001f30a" * 950,
    "x" * 2100,
)
WALLETS = (
    None,
    "",
    "Z",
    "～",
    "\U0001f600",
    "ex1",
    *[f"w{number}" for number in range(22)],
)
EXCHANGES = ("ex1", "ex2", "ex3")

JSON_NAMES = (*NAMES[:6], 12, [1, "a"], False)
NUMBERS = (
    None,
    0,
    "0",
    -0.5,
    " 2.5 ",
    "1e3",
    "",
    "N/A",
    "NaN",
    "1,250",
    "0.5d",
    "1e999",
    True,
    {},
)
BAD_NETUIDS = (
    None,
    " 7 ",
    "10.5",
    -2.5,
    "1.1e1",
    2**63,
    "9223372036854775807.4",
    "SN7",
    True,
    [7],
)
TIMES = (
    None,
    "",
    "2026",
    "2026-02-30",
    1777000000,
    "2026-05-06",
    "2026-05-06T23:59:59.5-08:00",
)
NON_RECORDS = (None, 3, "text", '{"netuid": 7}', [{"netuid": 7}], {}, {"NETUID": 7})
BROKEN_JSON = (
    "",
    " ",
    "<html>",
    '{"data": [{"netuid": 7}',
    '{"data": []} x',
    "{'data': []}",
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return the rows of every input table, in random order."""
    rng = Random(seed)
    runs = list(_generate_runs(rng))
    row_generators = {
        "pool_snapshots": _generate_pools(rng),
        "flow_records": _generate_flows(rng),
        "subnet_snapshots": _generate_attributes(rng),
        "validator_yields": _generate_yields(rng),
        "dereg_standings": _generate_rankings(rng),
        "transfers": _generate_transfers(rng),
        "api_responses": _generate_responses(
            rng, [run["run_id"] for run in runs[2:]] + ["unknown"]
        ),
    }
    tables = {
        name: list(_add_duplicates(rng, table_rows))
        for name, table_rows in row_generators.items()
    }
    tables["ingest_runs"] = runs
    tables["bronze_files"] = list(_generate_bronze_files(rng))
    tables["endpoints"] = [
        rows.endpoint("pools", "hourly"),
        rows.endpoint("tao_flow"),
        rows.endpoint("subnets", paginated=None),
        rows.endpoint("dereg_ranking", paginated=False),
        rows.endpoint("transfers", "hourly", enabled=False),
    ]
    tables["exchange_wallets"] = [
        {"coldkey": wallet, "exchange_name": name}
        for wallet, name in [
            ("ex1", "b"),
            ("ex1", "B"),
            ("ex1", None),
            ("ex2", None),
            ("ex3", ""),
        ]
    ]
    for table_rows in tables.values():
        rng.shuffle(table_rows)
    existing_ids = [row["transfer_id"] for row in tables["transfers"][:10]]
    return tables | {"bronze_feed_files": list(_generate_feed_files(rng, existing_ids))}


def _add_duplicates(rng: Random, table_rows: Iterator[dict]) -> Iterator[dict]:
    for row in table_rows:
        yield from [row] * rng.choices((1, 2, 3), (20, 2, 1))[0]


def _generate_snapshot_keys(
    rng: Random, day_sample_rate: float
) -> Iterator[tuple[int, dt.datetime]]:
    """Yield (netuid, timestamp) keys with gaps, truncated series, a skewed subnet and many ties."""
    for netuid in (7, *rng.sample(NETUIDS[1:], len(NETUIDS) - 3)):
        for day in DAYS[rng.choice((0, 0, 40, 74)) : rng.choice((None, None, 55))]:
            if day != 20 and rng.random() < day_sample_rate:
                for _ in range(rng.choice((1, 1, 1, 2, 9 if netuid == 7 else 3))):
                    yield netuid, at(day, rng.choice((0, 0, 2.5, 12, 12.25, 23.9999)))


def _maybe_corrupt(rng: Random, value: object, *replacements: object) -> object:
    return value if rng.random() < 0.85 else rng.choice((None, *replacements))


def _random_fetch_time(rng: Random, event_time: dt.datetime) -> dt.datetime:
    return event_time + dt.timedelta(days=rng.choice((0, 0, 0, 0, 1, 12, -1)))


def _generate_pools(rng: Random) -> Iterator[dict]:
    for netuid, timestamp in _generate_snapshot_keys(rng, 0.9):
        price = 0.25 if netuid in (10, 11) else rng.randint(1, 12) / 64
        yield rows.pool(
            netuid,
            timestamp,
            None if netuid == 12 else _maybe_corrupt(rng, price, 0.0, -1.0),
            root_prop=_maybe_corrupt(rng, 0.5, 0.0, 1.0, 1.5),
            fear_greed=_maybe_corrupt(rng, 40.0, -1.0, 100.0),
            tao_reserve=_maybe_corrupt(rng, rng.randint(1, 9) * 100.0, 0.0, 3e-7),
            alpha_reserve=_maybe_corrupt(rng, 5000.0, -1.0),
            market_cap_tao=_maybe_corrupt(rng, rng.uniform(1, 1e4), 2e-8),
            fetched_at=_random_fetch_time(rng, timestamp),
        )


def _generate_flows(rng: Random) -> Iterator[dict]:
    for netuid, timestamp in _generate_snapshot_keys(rng, 0.85):
        if netuid != 13:
            net_flow = rng.randint(-9999, 9999) / 8 * rng.choice((1, 1, 1, 1, 1, 30))
            inflow = _maybe_corrupt(rng, net_flow + 50)
            outflow = _maybe_corrupt(rng, 50.0, -1)
            gross_flows = {"inflow_tao": inflow, "outflow_tao": outflow}
            fetch_metadata = {"fetched_at": _random_fetch_time(rng, timestamp)}
            yield rows.flow(
                netuid,
                timestamp,
                _maybe_corrupt(rng, net_flow, 0.0),
                **gross_flows,
                **fetch_metadata,
            )
    yield from (rows.flow(13, at(day), 0.1 if day < 60 else 7.3) for day in DAYS)


def _generate_attributes(rng: Random) -> Iterator[dict]:
    attributes = {}
    for netuid, timestamp in _generate_snapshot_keys(rng, 0.3):
        if not attributes or rng.random() < 0.3:
            attributes = {
                "subnet_name": rng.choice(NAMES),
                "owner_coldkey": rng.choice(WALLETS[:12]),
                "emission_enabled": rng.choice((True, True, False, None)),
            }
        share = rng.choice((None, 0.0, 0.125, 0.125, 0.5, 2.5))
        yield rows.record(netuid, timestamp, emission_share=share, **attributes)


def _generate_yields(rng: Random) -> Iterator[dict]:
    for netuid, timestamp in _generate_snapshot_keys(rng, 0.1):
        for hotkey in rng.choices(("a", "A", "b", "～", "\U0001f600"), k=3):
            stake = _maybe_corrupt(rng, 8.0, 0.0)
            apy = _maybe_corrupt(rng, rng.choice((0.5, 1.0, 400.0)))
            yield rows.record(
                netuid, timestamp, validator_hotkey=hotkey, stake_alpha=stake, apy=apy
            )


def _generate_rankings(rng: Random) -> Iterator[dict]:
    for netuid, timestamp in _generate_snapshot_keys(rng, 0.1):
        standing = _maybe_corrupt(rng, rng.randint(0, 5))
        is_immune = _maybe_corrupt(rng, False, True, True)
        yield rows.record(netuid, timestamp, standing=standing, is_immune=is_immune)


def _generate_transfers(rng: Random) -> Iterator[dict]:
    small_amounts = (None, 0, -5, 4 * 10**10, 6 * 10**10, 10**11)
    for _, timestamp in _generate_snapshot_keys(rng, 0.6):
        sender = rng.choice(WALLETS[:12])
        receiver = rng.choice((*EXCHANGES, None))
        yield rows.transfer(sender, receiver, timestamp, rng.choice(small_amounts))
    for _ in range(30):
        sender = rng.choice(WALLETS)
        receiver = rng.choice((*WALLETS, *EXCHANGES * 2))
        yield rows.transfer(
            sender, receiver, at(30), rng.choice((10**11 + 1, 2**63 - 1))
        )


def _generate_runs(rng: Random) -> Iterator[dict]:
    endpoint_filters = (
        None,
        None,
        None,
        [],
        ["pools", "pools"],
        ["Pools", "transfers"],
        ["subnets", None],
    )
    for run_index in range(24):
        yield rows.run(
            f"run {run_index}%+" if run_index == 5 else f"run{run_index}",
            rng.choice(("daily", "daily", "hourly")),
            started_at=at(rng.choice((6, 106, 107)), rng.uniform(2, 3)),
            only_names=rng.choice(endpoint_filters),
        )


def _generate_api_record(rng: Random, endpoint_name: str, day: int) -> object:
    def fuzz_number(value: object) -> object:
        return _maybe_corrupt(rng, value, *NUMBERS)

    timestamp = _maybe_corrupt(
        rng, at(day - rng.choice((0, 0, 9)), 5).isoformat() + "Z", *TIMES
    )
    amount_rao = str(rng.randint(-9999, 9999) * 125_000_000)
    fields = {
        "pools": {
            "timestamp": timestamp,
            "block_number": fuzz_number(4_000_000),
            "price": fuzz_number(rng.randint(1, 12) / 64),
            "fear_and_greed_index": fuzz_number(None),
            "fear_and_greed": fuzz_number(12),
            "tao_in": fuzz_number(amount_rao),
        },
        "tao_flow": {
            rng.choice(("timestamp", "date")): timestamp,
            "net_tao_flow": fuzz_number(None),
            rng.choice(("tao_flow", "net_flow")): fuzz_number(amount_rao),
            "buy_volume": fuzz_number(amount_rao),
        },
        "subnets": {
            rng.choice(("subnet_name", "name")): rng.choice(JSON_NAMES),
            "identity": rng.choice((None, "text", {"subnet_name": "Inner"})),
            "owner": rng.choice(
                (None, "w1", {"ss58": "w2"}, {"ss58": None}, {"hex": "0x1"})
            ),
            rng.choice(("emission", "emission_percentage")): fuzz_number(25),
            "subnet_emission_enabled": rng.choice(
                (True, 0, "YES", "f", "maybe", " t", None)
            ),
        },
        "dereg_ranking": {
            "standing": fuzz_number(3),
            "is_immune": rng.choice((True, False)),
        },
    }[endpoint_name]
    netuid = _maybe_corrupt(rng, rng.choice(NETUIDS[:6]), *BAD_NETUIDS)
    return (
        {"netuid": netuid} | fields if rng.random() < 0.95 else rng.choice(NON_RECORDS)
    )


def _generate_bronze_files(rng: Random) -> Iterator[dict]:
    for day in range(64, 100):
        for endpoint_name in (
            "pools",
            "tao_flow",
            rng.choice(("subnets", "dereg_ranking")),
        ):
            records = [
                _generate_api_record(rng, endpoint_name, day)
                for _ in range(rng.choice((0, 5, 9, 9)))
            ]
            body = rows.envelope(records, _maybe_corrupt(rng, at(day, 6)))
            yield rows.bronze_file(endpoint_name, "first", body, day)
            reformatted_body = json.dumps(json.loads(body), sort_keys=True, indent=1)
            declared_count = rng.choice((None, "2", 2.5, -1, {}))
            edge_case_bodies = (
                *[reformatted_body] * 3,
                rows.envelope(records[:2], at(day, 6), row_count=declared_count),
                rows.envelope([], data=rng.choice((None, "[]", {"netuid": 7}))),
                rng.choice((*BROKEN_JSON, f"[{body}]", f"{body},{body}", "null", "7")),
            )
            yield rows.bronze_file(
                endpoint_name, "second", rng.choice(edge_case_bodies), day
            )


def _generate_payload(
    rng: Random, endpoint_name: str, page: int, last_page: int
) -> str | None:
    records = [
        _generate_api_record(rng, endpoint_name, 106) for _ in range(rng.randint(0, 4))
    ]
    is_last = page >= last_page
    if rng.random() < 0.1:
        return rng.choice((None, *BROKEN_JSON))
    pagination = {
        "current_page": page,
        "total_pages": _maybe_corrupt(rng, last_page, "9", 9.5),
    }
    payloads = [
        {"pagination": {"next_page": None if is_last else 0}, "data": records},
        {"data": records, "pagination": pagination},
        {
            "pagination": {"next_page": "" if not is_last else None},
            "data": {"netuid": 7},
        },
        records if is_last else [page] * 200,
    ]
    if is_last:
        payloads += [
            None,
            "text",
            {"data": None, "netuid": 0},
            {"data": 0, "pagination": []},
            {},
        ]
    return json.dumps(rng.choice(payloads), indent=rng.choice((None, 1)))


def _generate_responses(rng: Random, run_ids: list[str]) -> Iterator[dict]:
    edge_case_sequences = [
        [429, 503, 200],
        [200, 200],
        [200, 500],
        [500] * 6,
        [None],
        [429, 404],
    ]
    status_sequences = [[200]] * 14 + edge_case_sequences
    for run_id in run_ids:
        received_at = at(rng.choice((89, 90, 106, 107)), 23.97)
        for endpoint_name in ("pools", "tao_flow", "subnets", "dereg_ranking"):
            last_page = rng.randint(1, 3)
            for page in range(
                _maybe_corrupt(rng, 1) or 2, last_page + rng.choice((1, 1, 2))
            ):
                for attempt, status in enumerate(
                    rng.choice(status_sequences), _maybe_corrupt(rng, 1) or 2
                ):
                    received_at += dt.timedelta(
                        seconds=rng.choice((0, 0.25, 12, 15, 30, 60))
                    )
                    response_metadata = {
                        "attempt": attempt,
                        "status": status,
                        "received_at": received_at,
                    }
                    payload = _generate_payload(rng, endpoint_name, page, last_page)
                    yield rows.response(
                        run_id, endpoint_name, page, payload, **response_metadata
                    )


def _generate_feed_files(rng: Random, existing_ids: list[int]) -> Iterator[dict]:
    def make_address_fields(field: str, flat_field: str, values: tuple) -> dict:
        value = _maybe_corrupt(rng, rng.choice(values), "", 5, ["ex1"], " ex1")
        schema_variants = (
            {field: {"ss58": value}},
            {flat_field: value},
            {field: value, flat_field: ""},
        )
        return rng.choice(schema_variants)

    def make_yield_record() -> dict:
        return make_address_fields("hotkey", "validator_hotkey", ("a", "A", "new")) | {
            "netuid": _maybe_corrupt(rng, rng.choice(NETUIDS), *BAD_NETUIDS),
            rng.choice(("stake", "alpha_stake")): _maybe_corrupt(rng, 8e9, *NUMBERS),
            "apy": rng.choice((1.25, *NUMBERS)),
            "apy_percentage": _maybe_corrupt(rng, "350", *NUMBERS),
        }

    def make_transfer_record() -> dict:
        sender = make_address_fields("from", "from_coldkey", WALLETS[:12])
        return (sender | make_address_fields("to", "to_coldkey", EXCHANGES)) | {
            "id": _maybe_corrupt(
                rng, rng.choice((*existing_ids, *range(-60, 0))), "5-01", 2**63
            ),
            "transfer_id": _maybe_corrupt(rng, str(2**53 + rng.randrange(9))),
            "timestamp": _maybe_corrupt(rng, str(at(rng.choice(DAYS), 3)), *TIMES),
            rng.choice(("amount", "amount_rao")): _maybe_corrupt(
                rng, 10**11 + 1, "2.5", 2**64
            ),
        }

    for day in range(60):
        endpoint_name, make_record = rng.choice(
            (
                ("validator_yield", make_yield_record),
                ("transfers", make_transfer_record),
            )
        )
        records = [
            _maybe_corrupt(rng, make_record(), *NON_RECORDS)
            for _ in range(rng.randrange(12))
        ]
        body = rows.envelope(records, _maybe_corrupt(rng, at(rng.choice((30, 62, 70)))))
        yield rows.bronze_file(
            endpoint_name, f"feed{day}", _maybe_corrupt(rng, body) or "{", day
        )
