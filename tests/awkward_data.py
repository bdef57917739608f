"""Synthetic test inputs that combine all edge cases in one dataset.

The data is skewed: a third of the orders belong to one user, a fifth share one timestamp, and one
order has a quarter of the order lines. Some timestamps fall in a daylight saving time gap. The data
also includes nulls, duplicate rows, orphan rows and deliberately malformed text.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

START = datetime(2024, 2, 5)
PEAK_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
ORDER_COUNT = 2400

PRODUCT_NAMES = [
    'say "hi", ok',
    "back\\slash\\",
    " padded ",
    "two\nlines",
    "NA",
    "",
    "🍓é",
    None,
]
DEPARTMENTS = ["alcohol", "Alcohol", "alcohol ", "produce", "bakery"]

ID_TEXTS = [
    "7",
    " 007 ",
    "7.0",
    "7.5",
    "7.00",
    "-7",
    "9" * 18,
    "9" * 19,
    "7\n",
    "٧",
    "",
    " ",
    None,
]
TIP_TEXTS = ["True", "FALSE", " 1 ", "0.0", "1.00", "nan", "yes", "\ttrue", "", None]
DATE_TEXTS = [
    "2024-03-10 02:30:00",
    "2024-02-29T23:59:59.123456",
    "2024-02-29T23:59:59.1234567",
    " 2024-01-31 ",
    "0001-01-01",
    "0000-01-01",
    "1582-10-10",
    "2023-02-29",
    "2024-13-01",
    "2024-01-31 24:00:00",
    "2024-01-31 18:05:60",
    "2024-01-31 18:05",
    "2024-01-31 18:05:00Z",
    "2024-1-3",
    "today",
    "",
    None,
]
CSV_RECORDS = [
    "1,2,3,milk,4,dairy,5,chilled",
    '"1","2","","a ""b"", c",,"",5,NA',
    '1,2,123456789,"two\r\nlines",4,back\\,5, null ',
    '1,2,3,"""",4,a\nb,5,',
    '1,2,3,"' + 'x""' * 20_000 + '",4,a,5,b',
    "1,2,1234567890,milk,4,dairy,5,chilled",
    "1,,3,milk,4,dairy,5,chilled",
    " 1,2,3,milk,4,dairy,5,chilled",
    "1\n,2,3,milk,4,dairy,5,chilled",
    "1,2,3,milk,-4,dairy,5,chilled",
    "1,2,3,milk,4,dairy,5",
    "1,2,3,milk,4,dairy,5,chilled,",
    '1,2,3,"milk,4,dairy,5,chilled',
    '1,2,3,mi"lk,4,dairy,5,chilled',
    '1,2,3,"milk" ,4,dairy,5,chilled',
    '1,2,3,milk,4,dairy,5,"chilled"\n',
    '"order_id",b,c,d,e,f,g,h',
    ",,,,,,,",
    " ",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    orders = _orders(rng)
    order_ids = [order_id for order_id, _, _ in orders] + [-1, -2]
    tips = [
        (i, _value_or_null(rng, rng.random() < 0.2 + 0.15 * (u % 5)))
        for i, u, _ in orders
    ]
    order_texts = (
        (n, ID_TEXTS[n % 13], ID_TEXTS[n % 11], DATE_TEXTS[n % 17], TIP_TEXTS[n % 10])
        for n in range(200)
    )
    return {
        "orders": orders,
        "lines": _generate_lines(rng, order_ids),
        "tips": [*rng.sample(tips, 2100), (-1, True)],
        "template": list(enumerate([*rng.choices(order_ids, k=400), -2])),
        "feed": _generate_feed(rng, order_ids),
        "order_texts": list(order_texts),
        "line_records": list(enumerate(CSV_RECORDS)),
    }


def _value_or_null(rng: random.Random, value, null_rate: float = 0.04):
    return None if rng.random() < null_rate else value


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp in a ten-week range, excluding the weekdays of the third week."""
    day = rng.choice([day for day in range(70) if not 14 <= day < 19])
    return START + timedelta(day, microseconds=rng.randrange(86_400_000_000))


def _orders(rng: random.Random) -> list[tuple]:
    orders = [
        (
            order_id,
            2 if rng.random() < 1 / 3 else rng.randrange(150),
            _value_or_null(
                rng,
                PEAK_TIMESTAMP if rng.random() < 0.2 else _random_timestamp(rng),
                0.08,
            ),
        )
        for order_id in rng.sample(range(2**40, 2**40 + 9000), ORDER_COUNT - 3)
    ]
    return [*orders, (1, 900, None), (2, 900, None), (3, 901, START)]


def _generate_lines(rng: random.Random, order_ids: list[int]) -> list[tuple]:
    lines = []
    for _ in range(9000):
        product_id = 0 if rng.random() < 1 / 3 else rng.randrange(60)
        aisle_id = product_id % 7 if rng.random() < 0.95 else rng.randrange(7)
        nullable_fields = (
            rng.randrange(1, 4),
            rng.choice(PRODUCT_NAMES),
            aisle_id,
            f"aisle {aisle_id % 6}",
            aisle_id % 3,
            DEPARTMENTS[aisle_id % 5],
        )
        order_id = order_ids[7] if rng.random() < 0.25 else rng.choice(order_ids)
        lines.append(
            (
                order_id,
                product_id,
                *(_value_or_null(rng, value) for value in nullable_fields),
            )
        )
    return [line for line in lines + lines[:200] if line[0] != 3]


def _generate_feed(rng: random.Random, order_ids: list[int]) -> list[tuple]:
    deliveries = [
        (
            delivery_id,
            START + timedelta(hours=rng.randrange(6)),
            _value_or_null(rng, rng.choice([*order_ids[:60], *range(100, 160)])),
            _value_or_null(rng, rng.choice([2, 2, 3])),
            _value_or_null(rng, _random_timestamp(rng), 0.6),
            _value_or_null(rng, rng.random() < 0.5, 0.6),
        )
        for delivery_id in range(300)
    ]
    return rng.choices(deliveries, k=450)
