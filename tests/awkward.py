"""Small synthetic test tables with frequent edge-case values and duplicate keys."""

import random
from datetime import date, datetime, timedelta
from itertools import cycle

from presstally.sources.schemas import RATE_CURRENCIES

TITLES = [
    "All",
    "Alpha",
    "alpha",
    "Alpha ",
    "Alpho",
    "",
    "?",
    "Café",
    "Cafe\u0301",
    "📘" * 30,
]
TITLES += [
    'The "Long"\nTitle, Complete and Unabridged',
    "A Longer Title, Complete and Unabridged",
]
MONTHS = ["March", "MARCH", "april", "May", "June", "December", "Mar.", " May", ""]
YEARS = [
    "2015",
    "2016",
    "2017",
    "2018",
    "2019",
    "2019",
    "2020",
    "2020",
    "2020",
    "2021",
    "2021",
]
IRREGULAR_YEARS = [
    "2020 (1)",
    "2020uk",
    "2020UK",
    "2019-2020",
    "x2020",
    "20",
    "2020\n",
    "1999",
    "2.0`2",
    "",
]
CURRENCIES = ["USD"] * 6 + ["GBP"] * 3 + ["EUR", "JPY", "AUD", "gbp", "USD ", "SEK", ""]
FLAGS = ["TRUE", "FALSE"] * 8 + ["true", "Yes", " TRUE"]
TODAY = date(2021, 8, 1)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def maybe_null(value, null_rate=0.06):
        return None if rng.random() < null_rate else value

    def choice_or_null(options, null_rate=0.06):
        return maybe_null(rng.choice(options), null_rate)

    def random_amount():
        typical_amount = round(rng.uniform(-40, 200), rng.choice([2, 4]))
        return choice_or_null(
            [typical_amount] * 8
            + [0, 0.125, 1.015, 0.545, -0.004, 0.02, 25, 4000, -3000]
        )

    def random_isbn():
        return choice_or_null([7] * 8 + list(range(40)))

    def random_asin():
        return choice_or_null(
            ["B7"] * 10 + [f"B{n}" for n in range(25)] + ["b7", "B7 ", ""], 0.1
        )

    def random_timestamp():
        return datetime(2021, 2, 1) + timedelta(days=rng.choice([-40, -40, -3, 0, 9]))

    def random_fx_rate():
        return choice_or_null(
            [round(rng.uniform(0.01, 2), 10)] * 12 + [float("nan"), float("inf")]
        )

    prices = cycle([0.99, 2.99, 4.99, 2.99, 9.99, 0, 0.0001, 7.5, 3, 1.25, None])

    def random_store_line():
        sold = rng.choice([0, 1, 2, 30, -1])
        refunded = rng.choice([0, 0, 0, 1, 9])
        return dict(
            sheet=rng.choice(["e-books", "paperbacks"]),
            title=choice_or_null(TITLES),
            author=choice_or_null(["Ann Lee", "Bo Ray", "?"]),
            asin=random_asin(),
            isbn=choice_or_null(["31", "3-2", "033", "+34", "x", ""], 0.8),
            marketplace=choice_or_null(["us", "uk", ""]),
            units_sold=maybe_null(sold),
            offer_price=next(prices),
            units_refunded=maybe_null(refunded),
            net_units_sold=choice_or_null([sold - refunded] * 9 + [5]),
            currency=choice_or_null(CURRENCIES),
            amount=random_amount(),
        )

    digital_sales = []
    for workbook_index in range(70):
        report_period = dict(
            report_month=choice_or_null(MONTHS),
            report_year=choice_or_null(YEARS[4:] * 5 + IRREGULAR_YEARS),
        )
        account_id = rng.randint(1, 3)
        lines = [random_store_line() for _ in range(rng.randint(1, 12))]
        for version in range(rng.choice([1, 1, 2])):
            file_metadata = dict(
                file_path=f"{workbook_index}-{version}.xlsx",
                account_id=account_id,
                received_at=random_timestamp(),
            )
            for row_no, line in enumerate(rng.sample(lines, len(lines))):
                digital_sales += [
                    {**file_metadata, **report_period, **line, "row_no": row_no}
                ] * rng.choice([1] * 8 + [3])

    months = [
        date(year, month, 1)
        for year in (2014, 2019, 2020, 2021)
        for month in range(1, 13)
    ]
    quotes = [
        dict(
            quote_date=date(2014, 11, 1) + timedelta(days),
            currency=currency,
            usd_rate=random_fx_rate(),
        )
        for currency in ("GBP", "EUR", "JPY", "gbp", "SEK")
        for days in rng.sample(range(2600), 60)
    ]
    return {
        "digital_sales": digital_sales,
        "print_sales": [
            dict(
                account_id=rng.randint(1, 4),
                received_at=random_timestamp(),
                report_year=rng.choice(YEARS * 4 + IRREGULAR_YEARS),
                isbn_13=choice_or_null([7] * 12 + list(range(30))),
                title=choice_or_null(TITLES),
                author=choice_or_null(["Lee, Ann"] * 5 + ["Ray, Bo"]),
                page_count=choice_or_null([200] * 4 + [799, 800]),
                currency=choice_or_null(CURRENCIES),
                net_quantity=choice_or_null([-2, 0, 1, 3, 50]),
                amount=random_amount(),
            )
            for _ in range(500)
        ],
        "direct_sales": [
            dict(
                account_id=rng.randint(2, 5),
                entered_at=random_timestamp(),
                sale_date=maybe_null(
                    date(2021, 1, 1)
                    + timedelta(rng.choice([-3000, -9, -1, 0, 1, 364, 365]))
                ),
                isbn_13=choice_or_null([7, 8, 35, 99]),
                quantity=choice_or_null([-1, 0, 2]),
                usd_revenue=random_amount(),
            )
            for _ in range(60)
        ],
        "title_catalog": [
            dict(
                row_ord=row_ord,
                account_id=rng.randint(1, 3),
                isbn_13=random_isbn(),
                asin=choice_or_null([random_asin(), None]),
                product_id=choice_or_null(
                    ["7", "07", "", "All", *map(str, range(100, 150))]
                ),
                title=choice_or_null(TITLES),
                product_line=choice_or_null(
                    ["History", "History", "history", "Poetry", ""]
                ),
                pub_date=maybe_null(
                    TODAY
                    - timedelta(rng.choice([-40, 0, 30, 365, 366, 578, 579, 900, 3000]))
                ),
                royaltied=choice_or_null(FLAGS),
                public_domain=choice_or_null(FLAGS),
                author_id=choice_or_null(range(1, 14)),
                list_price=choice_or_null([10, 10, 98.9999, 99]),
            )
            for row_ord in rng.sample(range(-50, 500), 60)
        ],
        "authors": [
            dict(
                row_ord=row_ord,
                author_id=choice_or_null(range(1, 13)),
                last_name=choice_or_null(
                    ["Lee", "2", "O'Ray/Estate", "..", "Ø" * 200, "a=b%c*"]
                ),
                full_name=choice_or_null(["Ann Lee", "Bo Ray", "Line\nBreak"]),
            )
            for row_ord in rng.sample(range(100), 20)
        ],
        "fx_rates": [
            dict(
                rate_month=month,
                **{code.lower(): random_fx_rate() for code in RATE_CURRENCIES},
            )
            for month in [*rng.sample(months, 42), date(2020, 3, 15)]
        ],
        "fx_quotes": quotes + quotes[:20],
    }
