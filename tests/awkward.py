"""Generate a small warehouse that covers a wide range of edge cases.

All data is synthetic, including the deliberately corrupted dates, ids and lines.
Values are drawn from short lists so that ties, duplicates and nulls occur in every combination.
"""

import csv
import io
import random

from tallymart.schemas import EXPORTED_SALE
from tests.support import date_row, write_warehouse

ANONYMOUS_IDS = [None, "", " ", "Unknown", "UNKNOWN"]
CUSTOMERS = [*ANONYMOUS_IDS, "C1", "c1", "C1 ", " C1", "C2", "C3", "é", "x" * 51]
PRODUCTS = ["", "P1", "p1", "P1 ", "P2", "P3", "P4", "P5", "P6"]
SALESPEOPLE = [None, "", "S1", "s1", "S2", "S3", "S4", "S5"]
NAMES = [None, "", "Ann", " ann ", 'Bo "B", Jr', "Zoë", "￮", "😀", "n" * 256]
LOCATIONS = [None, "", " ", "North", " north ", "NORTH", "\tNorth", "Süd", "South "]
CATEGORIES = [None, "", "Toys", " toys", "Home Décor", "k" * 101]
GOOD_DATES = [
    "05-03-2024",
    "5-3-2024",
    " 06-03-2024 ",
    "29-02-2024",
    "15-06-2022",
    "01-07-2023",
    "31-12-2023",
    "01-01-1900",
    "31-12-9999",
]
BAD_DATES = [
    None,
    "",
    "n/a",
    "29-02-2023",
    "2024-03-05",
    "05-03-24",
    "01-01-0000",
    "005-3-2024",
]
QUANTITIES = [None, 0, -1, 1, 1, 2, 7, 2_147_483_647]
PRICES = [None, "0.00", "-3.50", "9.99", "9.99", "12.00", "99999999.99"]
TOTALS = [None, "0.00", "-19.99", "19.99", "19.99", "250.10", "9999999999.99"]
DISCOUNTS = [None, "0.00", "0.00", "0.10", "-0.10", "0.35", "1.00", "1.50", "-999.99"]
STATUSES = [None, "", "Returned", " returned ", "Not Returned", "Not Returned"]
TIMESTAMPS = [
    "2024-01-01 00:00",
    "2024-03-31 23:59:59.999999",
    "2024-04-01 00:00",
    "2025-09-30 23:30",
]

RAW_VALUES = {
    "order_id": ["", "o1", "O1 ", *[None, "O0"] * 20, *(f"O{n}" for n in range(120))],
    "order_date": GOOD_DATES * 8 + BAD_DATES,
    "delivery_date": GOOD_DATES * 8 + BAD_DATES,
    "customer_id": CUSTOMERS + ["C7", "C8", "C9"],
    "customer_name": NAMES,
    "city": LOCATIONS,
    "state": LOCATIONS,
    "region": LOCATIONS,
    "product_id": [None, *PRODUCTS, "P9"],
    "product_name": NAMES,
    "category": CATEGORIES,
    "sub_category": CATEGORIES,
    "salesperson_id": SALESPEOPLE,
    "salesperson_name": NAMES,
    "order_quantity": QUANTITIES,
    "unit_price": PRICES,
    "total_price": TOTALS,
    "discount": DISCOUNTS,
    "payment_method": CATEGORIES,
    "return_status": STATUSES,
    "loaded_at": TIMESTAMPS,
}

DATES = [
    date_row(3, "2024-03-05", "2024-03-06"),
    date_row(2, "2024-03-05", None),
    date_row(5, "2024-03-05", "2024-03-06"),
    date_row(7, "2022-06-15", "2023-07-01"),
    date_row(8, "2022-07-01", "2022-07-02"),
    date_row(9, "2022-12-31", "2023-01-02"),
    date_row(11, "2023-01-01", "2023-01-02"),
    date_row(12, "2023-06-30", "2023-07-01"),
    date_row(13, "2023-07-01", "2023-07-01"),
    (14, "2023-12-31", "2023-12-31", None, None, None),
    (15, None, "2023-01-01", 2023, 1, 1),
    (16, None, None, None, None, None),
]
# 4 falls in a gap in the stored ids; 17 and 18 are the next surrogate keys a load assigns.
DATE_IDS = [None, 4, 17, 18, *(row[0] for row in DATES)]

SELECTIONS = [
    (1, None, None, None, None),
    (2, [], [], [], []),
    (-3, [2022, 2022, None], None, None, None),
    (4, [1999], None, None, None),
    (5, None, ["toys ", "TOYS", "home décor"], None, [" north"]),
    (6, None, None, [None], None),
    (7, None, [""], [" "], None),
    (10**12, [2023, 2024], None, ["süd", "north"], []),
]


def write_edge_case_warehouse(directory, seed=0):
    rng = random.Random(seed)
    choice = rng.choice
    raw_sales = _generate_raw_sales(rng)
    fact_keys = sorted(
        {(f"O{rng.randrange(150)}", choice(PRODUCTS)) for _ in range(260)}
    )
    foreign_key_values = CUSTOMERS, SALESPEOPLE, DATE_IDS
    facts = []
    for order_id, product_id in fact_keys:
        customer_id, salesperson_id, date_id = map(choice, foreign_key_values)
        values = map(choice, (QUANTITIES, TOTALS, DISCOUNTS, STATUSES))
        facts.append(
            (order_id, customer_id, product_id, salesperson_id, date_id, *values)
        )
    customer_ids = rng.sample(CUSTOMERS[1:], 9)
    return write_warehouse(
        directory,
        raw_sales=raw_sales,
        export_lines=_generate_export_lines(rng, raw_sales[:120]),
        fact_sales=facts,
        dim_customers=[
            (key, choice(NAMES), *rng.choices(LOCATIONS, k=3)) for key in customer_ids
        ],
        dim_products=[
            (key, choice(NAMES), choice(CATEGORIES), choice(CATEGORIES), choice(PRICES))
            for key in rng.sample(PRODUCTS, 7)
        ],
        dim_salesperson=[
            (key, choice(NAMES)) for key in rng.sample(SALESPEOPLE[1:], 5)
        ],
        dim_dates=DATES,
        dim_locations=[
            (index * 3, key, *rng.choices(LOCATIONS, k=4))
            for index, key in enumerate([None, *customer_ids[:4]])
        ],
        product_costs=[(key, choice(PRICES)) for key in rng.sample(PRODUCTS, 7)],
        slicer_selections=SELECTIONS,
        product_offers=[
            (
                i,
                choice([None, *PRODUCTS]),
                choice(DATES)[1],
                choice(DISCOUNTS),
                choice(QUANTITIES),
            )
            for i in range(400)
        ],
    )


def _generate_raw_sales(rng):
    """Generate random sales mixed with exact duplicates and copies with one column resampled."""
    sales = [
        {name: rng.choice(values) for name, values in RAW_VALUES.items()}
        for _ in range(220)
    ]
    duplicates = rng.choices(sales, k=40)
    for name, values in RAW_VALUES.items():
        duplicates += [
            sale | {name: rng.choice(values)} for sale in rng.choices(sales, k=8)
        ]
    return rng.sample(sales + duplicates, len(sales) + len(duplicates))


def _generate_export_lines(rng, sales):
    lines = [
        None,
        "",
        " ",
        ",".join(EXPORTED_SALE.names),
        "," * 19,
        ",".join(['""'] * 20),
    ]
    for sale in sales:
        record = sale | rng.choice(
            [{}] * 6
            + [{"order_quantity": text} for text in ("2147483648", "1.0", " 1", "-007")]
            + [{"discount": text} for text in ("1000", ".5", "0.125", "1e1")]
        )
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, quoting=quoting, lineterminator="")
        writer.writerow(record[name] for name in EXPORTED_SALE.names)
        line = buffer.getvalue()
        lines.append(
            rng.choice([line] * 6 + [line + ",", line[:-9], '"' + line, line + '"'])
        )
    file_names = ["a.csv", "b c+d%é.csv", "007"]
    return [
        (rng.choice(file_names), line_no, line) for line_no, line in enumerate(lines, 1)
    ]
