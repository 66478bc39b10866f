"""Small test datasets as lists of tuples, in each table's column order.

All names, emails, phone numbers and malformed strings are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NULL",
    "NA",
    "\\N",
    '""',
    "007",
    " padded  ",
    "Київ",
    "київ",
    "Київ ",
    "Киі\N{COMBINING DIAERESIS}в",
    "М'ясо",
    "Мʼясо",
    'comma, and "quotes"',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn",
    "lone\rreturn",
    "#hash\ttab",
    "🛒 {braces}",
    "long " * 2000,
]


def make_calendar_row(time_id, day):
    quarter = f"Q{(day.month + 2) // 3}"
    month = (day.month, f"{day:%B}")
    return (
        time_id,
        day,
        day.year,
        quarter,
        *month,
        day.day,
        day.isoweekday(),
        f"{day:%A}",
    )


def make_sale_row(
    sale_id,
    time_id=1,
    product=1,
    customer=1,
    seller=1,
    quantity=1,
    price="10",
    discount="0",
):
    """Build a sales row, computing the total from quantity, price and discount."""
    price = Decimal(price).quantize(Decimal("0.01"))
    discount = Decimal(discount).quantize(Decimal("0.001"))
    total = (quantity * price * (1 - discount)).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    ) + 0
    return (
        sale_id,
        time_id,
        product,
        customer,
        seller,
        quantity,
        price,
        discount,
        total,
    )


def move(update_id, timestamp, customer, city):
    """Build an upsert row that changes only the city of a ``make_sample_tables`` customer."""
    details = (f"C{customer}", None, None, city, None)
    return (update_id, datetime.fromisoformat(timestamp), "upsert", customer, *details)


def make_customer_delete_row(update_id, timestamp, customer):
    return (
        update_id,
        datetime.fromisoformat(timestamp),
        "delete",
        customer,
        *[None] * 5,
    )


def make_sample_tables():
    """Build a clean dataset small enough to verify every report by hand."""
    return {
        "countries": [(1, "Aland"), (2, "Borland")],
        "regions": [(1, "North", 1), (2, "South", 1), (3, "North", 1)],
        "cities": [(1, "Ash", 1), (2, "Birch", 2), (3, "Cedar", 3)],
        "categories": [(1, "Tools"), (2, "Їжа")],
        "subcategories": [(1, "Saws", 1), (2, "М'ясо", 2)],
        "products": [
            (1, "Twin", "PRD00001", 1, Decimal("1000.00")),
            (2, "Twin", "PRD00002", 1, Decimal("2500.00")),
            (3, "Solo", "PRD00003", 2, Decimal("10.05")),
        ],
        "customers": [(n, f"C{n}", None, None, n, None) for n in (1, 2, 3)],
        "sales_people": [(1, "S1", None, 2), (2, "S2", None, 1)],
        "time_dimension": [
            make_calendar_row(n + 1, date(2022, 1, 1) + timedelta(n))
            for n in range(1096)
        ],
        "sales_facts": [
            make_sale_row(1, 365, 1, 1, 1, quantity=1, price="1000"),
            make_sale_row(2, 366, 1, 1, 1, quantity=5, price="1000"),
            make_sale_row(3, 397, 2, 1, 2, quantity=2, price="2500", discount="0.1"),
            make_sale_row(4, 455, 2, 3, 2, quantity=1, price="2500", discount="0.2"),
            make_sale_row(5, 790, 2, 2, 1, quantity=4, price="2500"),
            make_sale_row(6, 1096, 3, 2, 2, quantity=1, price="10.05", discount="0.1"),
        ],
    }


def make_edge_case_tables():
    """Build all thirteen tables with every data quality issue their key constraints allow.

    Covers negative, zero and 64-bit ids, nulls in any other column, orphaned foreign keys, calendar
    gaps, out-of-order time ids and duplicate rows. Foreign keys are skewed: about a third reference
    the first row of the parent table.
    """
    rng = random.Random(7)

    def random_ids(count):
        return [2**40 + 5, 0, -3, *rng.sample(range(1, 10 * count), count - 3)]

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def random_fk(parent_ids):
        if rng.random() < 0.33:
            return parent_ids[0]
        return maybe_null(-99 if rng.random() < 0.05 else rng.choice(parent_ids))

    def random_name():
        return rng.choice(EDGE_CASE_STRINGS)

    def random_price():
        return Decimal(
            rng.choice([0, 1000, 1005, 500000, rng.randrange(700000)])
        ).scaleb(-2)

    def make_customer_details():
        number = rng.randrange(60)
        email = rng.choice(
            [f"u{number}@example.com", f" U{number}@Example.com ", "n/a", None]
        )
        phone = rng.choice(
            [f"+1 555 01{number:02}", f"1555-01{rng.randrange(60):02}", "-", None]
        )
        return (
            random_name(),
            email,
            phone,
            random_fk(cities),
            maybe_null(rng.choice(days)),
        )

    def random_timestamp():
        return datetime(2022, 1, 1) + timedelta(
            hours=rng.randrange(200) * 131, microseconds=-1
        )

    def random_millis():
        edge_cases = [None, 0.0, -5.0, 10.0, float("nan"), float("inf")]
        return rng.choice(edge_cases) if rng.random() < 0.3 else rng.uniform(1, 90)

    def make_sale(sale_id):
        keys = (
            random_fk(time_ids),
            random_fk(products),
            random_fk(customers),
            random_fk(sellers),
        )
        quantity = rng.choice([-2, 0, 1, 1, 2, 3, 5, 10, 150])
        discount = rng.choice(["0", "0", "0.1", "0.125", "0.2", "0.201", "-0.05", "1"])
        *measures, total = make_sale_row(
            sale_id, *keys, quantity, random_price(), discount
        )[5:]
        total += Decimal("0.01") if rng.random() < 0.05 else 0
        return (sale_id, *keys, *map(maybe_null, measures), maybe_null(total))

    def make_customer_update(update_id):
        op = rng.choice(["upsert", "upsert", "upsert", "delete", "DELETE"])
        details = (None,) * 5 if op == "delete" else rng.choice(recurring_details)
        return (update_id, random_timestamp(), op, random_fk(customers) or 0, *details)

    def make_geography_update(update_id):
        op = rng.choice(["upsert"] * 8 + ["delete", "DELETE"])
        level = rng.choice(
            ["city", "city", "city", "region", "country", "City", "district"]
        )
        geo_ids = (
            maybe_null(rng.choice([*ids[1:], -99]))
            for ids in (cities, regions, countries)
        )
        return (update_id, rng.choice(change_times), op, level, *geo_ids, random_name())

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 40
        return rng.sample(rows, len(rows))

    all_days = [date(2022, 1, 1) + timedelta(n) for n in range(1096)]
    days = [
        day for day in all_days if rng.random() < 0.6 and f"{day:%Y-%m}" != "2023-06"
    ]
    countries, regions, cities, categories, subcategories = map(
        random_ids, (8, 14, 30, 9, 12)
    )
    products, customers, sellers, time_ids = map(random_ids, (60, 90, 30, len(days)))
    recurring_details = [make_customer_details() for _ in range(6)] + [(None,) * 5]
    change_times = [datetime(2023, 5, 1), datetime(2024, 1, 1), datetime(2024, 7, 1)]
    return {
        "countries": [(n, random_name()) for n in countries],
        "regions": [(n, random_name(), random_fk(countries)) for n in regions[:-2]]
        + [(regions[-2], "Київ", None), (regions[-1], "Stateless", -99)],
        "cities": [(n, random_name(), random_fk(regions)) for n in cities],
        "categories": [(n, random_name()) for n in categories],
        "subcategories": [
            (n, random_name(), random_fk(categories)) for n in subcategories
        ],
        "products": [
            (
                n,
                random_name(),
                random_name(),
                random_fk(subcategories),
                maybe_null(random_price()),
            )
            for n in products
        ]
        + [(-50, "Never sold", None, subcategories[0], random_price())],
        "customers": [(n, *make_customer_details()) for n in [*customers, -50]],
        "sales_people": [
            (n, random_name(), maybe_null(days[0]), random_fk(regions))
            for n in [*sellers, -50, -51]
        ],
        "time_dimension": [
            make_calendar_row(*entry) for entry in zip(time_ids[::-1], days)
        ],
        "sales_facts": add_duplicates([make_sale(n) for n in random_ids(2500)]),
        "customer_updates": add_duplicates(
            [make_customer_update(n) for n in random_ids(400)]
        ),
        "query_timings": [
            (
                n,
                random_timestamp(),
                random_name() or "unnamed",
                random_millis(),
                random_millis(),
            )
            for n in random_ids(300)
        ],
        "geography_updates": add_duplicates(
            [make_geography_update(n) for n in random_ids(70)]
        ),
    }
