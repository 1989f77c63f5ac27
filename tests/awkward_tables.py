"""Generate random billing tables from pools of edge-case values.

All data is synthetic, and the malformed dates, tags and JSON are intentional. The pools are
small so that nulls, ties, duplicates and hot keys occur frequently.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.builders import NOON, add_file, export_directory, invoice, page

INVOICE_IDS = [
    *(f"G{n}" for n in range(12)),
    "g1",
    " G1",
    "G/1",
    "G_1",
    "G+ é%2F",
    "D1",
    "",
]
PERIODS = [
    *[
        "2023-07",
        "2023-08",
        "2024-06",
        "2024-07",
        "2024-07",
        "2024-08",
        "2024-08",
        "2024-09",
    ],
    *["2024-07-15", "2024-08-32", "2023-12-01T23:00:00-05:00", "2024", "", None],
]
TEXTS = [
    *["Alder", "Alder", "Alder", "alder", " Alder", "Velmorix", "Velmorix%", "Café"],
    *["Cafe\u0301", 'a,"b"\r\n\\', "#1", "\U0001f600", "\uff21", " ", "", None],
]
IDS = ["a", "a", "a", "b", "c", "d", "A", "", None]
AMOUNTS = [
    "0",
    "0.005",
    "-0.005",
    "1.005",
    "0.0049999999",
    "3",
    "-3",
    "100",
    "12345.6789",
    None,
]
CHARGE_TYPES = ["new", "renew", "cycleCharge", "usage", "cancelImmediate", "New", None]
CHARGE_TIMES = [
    *["2023-08-31T23:59:59.9999999Z", "2023-12-31T00:00:00", "2024-01-01T00:00:00Z"],
    *[
        "2024-01-31T00:00:00.5",
        "2024-02-29T00:00:00Z",
        "2024-06-15T00:00:00Z",
        "",
        None,
    ],
]
BROKEN_TIMES = [
    "2023",
    "2023-02-30T00:00:00Z",
    "2024-01-01",
    "2024-01-01T24:00:00Z",
    "31/08/2024",
]
DOUBLES = [
    1.5,
    1.5,
    2.25,
    0.000001,
    3.0,
    80.0,
    -2.0,
    0.0,
    float("nan"),
    float("inf"),
    None,
]
TAGS = [
    *[
        '{"costcenter":"A","env":"prod"}',
        '{"costcenter":"B"," Env ":"x","env":"x"}',
        "{}",
    ],
    *[
        '{"costcenter":""}',
        '{"costcenter":7,"n":null,"o":{"a":"b"}}',
        '{"CostCenter":"\\u0041"}',
    ],
    *[
        '"env":"prod"',
        '{"env":"prod"} x',
        '[{"env":"prod"}]',
        "{'env':'prod'}",
        "",
        None,
    ],
]
RESOURCES = [
    *[
        "/subscriptions/s/resourceGroups/G/providers/P/T/n",
        "/resourcegroups",
        "/providers/p",
    ],
    *["/SUBSCRIPTIONS/S/RESOURCEGROUPS/G/PROVIDERS/P/T/N", "//providers///"],
    *["x", "y", "z", "", None],
]
BROKEN_BODIES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '{"items":null}',
    '{"items":[{}',
    '{"items":[]}]',
]
BROKEN_LINES = [
    *[
        "",
        " \t",
        "[]",
        "null",
        "{} {}",
        '{"Quantity":',
        '{"Quantity":"NaN"}',
        '{"Quantity":true}',
    ],
    *[
        '{"UsageDate":"2024"}',
        '{"UsageDate":1,"UnitPrice":""}',
        '{"ChargeEndDate":"2024-02-30"}',
    ],
]


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    rng = random.Random(seed)
    manifests, export_lines = _exports(rng)
    tables = {
        "invoices": _generate_invoices(rng),
        "invoice_pages": _generate_listing_pages(rng),
        "invoice_lines": _lines(rng),
        "line_pages": _generate_fetch_pages(rng),
        "usage_pages": _generate_fetch_pages(rng),
        "daily_usage": _generate_usage(rng),
        "export_manifests": manifests,
        "export_lines": export_lines,
    }
    for name, rows in tables.items():
        add_file(data_dir, name, rows)


def _random_record(rng: random.Random, **pools: list) -> dict:
    return {name: rng.choice(pool) for name, pool in pools.items()}


def _random_sparse_record(rng: random.Random, **pools: list) -> dict:
    return {
        key: value
        for key, value in _random_record(rng, **pools).items()
        if rng.random() < 0.9
    }


def _generate_invoices(rng: random.Random) -> list[dict]:
    pools = {
        "documenttype": ["invoice", "", None],
        "amendsof": [*INVOICE_IDS, "gone", None],
    }
    return [
        invoice(
            rng.choice(INVOICE_IDS), rng.choice(PERIODS), **_random_record(rng, **pools)
        )
        for _ in range(40)
    ]


def _lines(rng: random.Random) -> list[dict]:
    lines = [
        _random_record(
            rng,
            invoiceid=[*INVOICE_IDS, "unlisted"],
            customerid=[*IDS, *"efghijklmnop"],
            customername=TEXTS,
            subscriptionid=[*IDS, *map(str, range(30))],
            skuname=["s", "s", "S", None],
            chargetype=CHARGE_TYPES,
            quantity=AMOUNTS,
            subtotal=AMOUNTS,
            taxtotal=AMOUNTS,
            totalforcustomer=AMOUNTS,
            chargestartdate=CHARGE_TIMES * 30 + BROKEN_TIMES,
            chargeenddate=CHARGE_TIMES + BROKEN_TIMES,
            subscriptionenddate=[
                "2024-10-04",
                "2024-10-05",
                "2024-12-31T1",
                "2025-01-01",
                "",
                None,
            ],
            priceadjustmentdescription=TEXTS,
            attributes=[{"kind": 'é"'}, {"kind": None}, None],
            productqualifiers=[[], ["a", None], [""], None],
        )
        for _ in range(400)
    ]
    return lines + rng.choices(lines[:10], k=40)


def _generate_usage(rng: random.Random) -> list[dict]:
    days = [date(2024, 5, 20) + timedelta(days=n) for n in range(75)] + [
        date(2023, 12, 31),
        None,
    ]
    timestamps = [
        datetime(2024, 5, 31, 23, 59, 59, 999999, tzinfo=UTC),
        datetime(2024, 6, 1, tzinfo=UTC),
        datetime(2024, 7, 10, 20, tzinfo=UTC),
        None,
    ]
    rows = [
        _random_record(
            rng,
            customerid=IDS,
            customername=TEXTS,
            subscriptionid=IDS,
            usagedate=days,
            chargestartdate=timestamps,
            metercategory=IDS,
            meterid=IDS,
            resourceuri=RESOURCES,
            unitprice=DOUBLES,
            quantity=DOUBLES,
            billingpretaxtotal=DOUBLES,
            pricingpretaxtotal=DOUBLES,
            effectiveunitprice=DOUBLES,
            pctobcexchangerate=[*DOUBLES, 80 + rng.random()],
            pctobcexchangeratedate=timestamps,
            billingcurrency=["INR", "USD", None],
            pricingcurrency=["USD", None],
            tags=TAGS,
            credittype=["x", None],
            billing_month=[date(2024, month, 1) for month in (5, 6, 7, 9)]
            + [date(2024, 6, 2)],
        )
        for _ in range(700)
    ]
    return rows + rng.choices(rows[:10], k=40)


def _generate_page_body(
    rng: random.Random, items: list, token: str | None
) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(BROKEN_BODIES)
    invalid_items = rng.choice([[], [], [], [None], [7, "text", []]])
    return json.dumps(
        {"items": items + invalid_items, "continuationToken": token},
        indent=rng.choice([None, 1]),
    )


def _generate_listing_pages(rng: random.Random) -> list[dict]:
    start_dates = ["2024-09-01", "2024-10-01T00:00:00Z", "2024-10-99", "", None]
    pools = {
        "id": [*INVOICE_IDS, "G99", None],
        "billingPeriodStartDate": start_dates,
        "amendsOf": IDS,
    }
    return [
        {
            "page_no": page_no,
            "fetched_at": NOON,
            "body": _generate_page_body(
                rng,
                [_random_sparse_record(rng, **pools) for _ in range(rng.randrange(5))],
                None,
            ),
        }
        for page_no in rng.sample(range(-5, 1000), 12)
    ]


def _generate_fetch_pages(rng: random.Random) -> list[dict]:
    numbers = [1, -2.5, "3.25", 1e-07, "1e2", "", "n/a", True, [1], None]
    pools = {
        "customerName": [*TEXTS, 12],
        "subscriptionId": IDS,
        "meterId": IDS,
        "usageDate": [
            "2024-06-01T23:00:00-05:00",
            "2024-06-02",
            "2024-06-31",
            "",
            None,
        ],
        "quantity": numbers,
        "totalForCustomer": numbers,
        "billingPreTaxTotal": numbers,
        "attributes": [{"kind": "k"}, {"other": 1}, "text", None],
        "productQualifiers": [["a", None], [], "text", None],
        "invoiceId": ["other"],
    }
    pages = []
    for fetch_id in range(24):
        invoice_id = rng.choice([*INVOICE_IDS, "G99"])
        last_page_no = rng.randint(1, 3)
        for page_no in range(last_page_no + 2):
            num_versions = rng.choice(
                [1] * 8 + [0, 2, 3] if 1 <= page_no <= last_page_no else [0] * 5 + [1]
            )
            for _ in range(num_versions):
                items = [
                    _random_sparse_record(rng, **pools) for _ in range(rng.randrange(4))
                ]
                token = rng.choice(["next", ""]) if page_no < last_page_no else None
                pages.append(
                    page(
                        fetch_id,
                        page_no,
                        _generate_page_body(rng, items, token),
                        invoice_id,
                    )
                )
    rng.shuffle(pages)
    return pages


def _exports(rng: random.Random) -> tuple[list[dict], list[dict]]:
    pools = {
        "CustomerId": IDS,
        "CustomerName": TEXTS,
        "SubscriptionId": ["a", None],
        "UsageDate": ["2024-09-01", "2024-09-02T23:00:00-05:00", None],
        "ChargeStartDate": [
            "2024-09-01T00:00:00",
            "2024-09-01T05:30:00.25+05:30",
            None,
        ],
        "BillingPreTaxTotal": [1, "2.5", -0.25, None],
        "Unknown": [{"nested": []}],
    }
    manifests, lines = [], []
    for export_no in range(30):
        month = rng.choice(["202409", "202409", "202410", "202410", "202413"])
        root = export_directory(
            str(export_no), month, rng.choice(["INR", "INR", "USD", "inr"])
        )
        root += rng.choice(["", "/", "/Fragment=full"])
        blob_names = rng.choice(
            [["a"], ["a"], ["a", "b/é"], ["a", "a", ""], ["a", None], [], None]
        )
        manifest = {
            "id": f"{export_no} é",
            "createddatetime": NOON
            + timedelta(hours=rng.randrange(3) * 11, microseconds=export_no % 2),
            "rootdirectory": rng.choice([root] * 12 + ["pending", None]),
            "blobcount": rng.choice([1, 2, None]),
            "blobs": blob_names and [{"name": name} for name in blob_names],
        }
        manifests += [manifest] * rng.choice([1, 1, 2])
        for name in ["a", "b/é", ""]:
            for _ in range(rng.choice([0, 3, 4, 5, 6, 7])):
                is_malformed = rng.random() < 0.04
                text = (
                    rng.choice(BROKEN_LINES)
                    if is_malformed
                    else json.dumps(_random_sparse_record(rng, **pools))
                )
                lines.append(
                    {"rootdirectory": root, "blob_name": name, "line_text": text}
                )
    rng.shuffle(manifests)
    return manifests, lines
