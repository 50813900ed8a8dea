"""Small source tables sampled from edge-case values to produce many ties and key collisions.

All names and the deliberately malformed CSV lines are synthetic test data.
"""

from __future__ import annotations

from datetime import date
from random import Random

from stratamart import schemas

INT_MAX, BIGINT_MAX = 2**31 - 1, 2**63 - 1

IDS = [None, 0, -1, 29466, BIGINT_MAX, -BIGINT_MAX - 1, *range(1, 60)]
NUMBERS = [
    None,
    "",
    " ",
    "k1 ",
    " K1",
    "K1\t",
    "é1",
    "É1",
    *[f"K{n}" for n in range(40)],
]
LONG_NAME = "Wolfeschlegel" * 9
FIRST_NAMES = [
    None,
    "",
    "  ",
    "Ann",
    " ann ",
    "Anne",
    "Änne",
    "Jo",
    "Al",
    "\tAl",
    '"Al"',
    "𝒜nn",
]
FIRST_NAMES += [LONG_NAME, LONG_NAME[1:] + "x", LONG_NAME[:32], LONG_NAME[:34]]
LAST_NAMES = [None, "", "Roe", "roe ", " ROE", "Röe"]
CODES = [
    None,
    "",
    " ",
    "M",
    " m",
    "F ",
    "f",
    "S",
    "R",
    "t ",
    "M\t",
    "Male",
    " female ",
    "X",
]
DATES = [
    None,
    date(1000, 1, 2),
    date(1582, 10, 10),
    date(2020, 2, 29),
    date(2023, 1, 1),
]
DATES += [
    date(2023, 3, 31),
    date(2023, 4, 1),
    date(2025, 1, 1),
    date(2025, 1, 2),
    date.max,
]
PRODUCT_NUMBERS = [
    None,
    "",
    " P1",
    "p1",
    "P1  ",
    "Ü-1",
    "ü-1",
    *[f"P{n}" for n in range(14)],
]
CATEGORY_PREFIXES = ["AA-01-", "AA-01-", "aa-01_", "BB-02-", "CC   -", "ZZ-99-"]
CATEGORY_IDS = [None, "AA_01", "aa_01 ", "BB_02", " BB_02", "CC", "DD_04"]
COUNTRIES = [
    None,
    "",
    " ",
    "DE",
    " de ",
    "us",
    "USA",
    "Peru",
    " Peru",
    "peru",
    "n/a",
    "\tUS",
]
ORDER_NUMBERS = [
    None,
    None,
    None,
    None,
    "",
    "so1",
    "SO1 ",
    " SO1",
    *[f"SO{n}" for n in range(60)],
]
INT_DATES = [
    None,
    0,
    -1,
    -2023010,
    5489,
    2023011,
    202301011,
    20230229,
    21000229,
    20231301,
    20230431,
]
INT_DATES += [
    20230100,
    10000101,
    15821010,
    99991231,
    20000229,
    20241201,
    20241202,
    20241231,
]
INT_DATES += [
    20220331,
    20230101,
    20230331,
    20230401,
    20240229,
    20240331,
    20240630,
    20240701,
] * 3
MEASURE_VALUES = [None, 0, -7, -2, 1, 1, 2, 2, 3, 10, 20, 25]
MONEY_VALUES = [*MEASURE_VALUES, INT_MAX, -INT_MAX - 1]
EXTRACT_DATES = [date(2025, 1, 2), date(2025, 1, 15), date(2025, 1, 31)]
BAD_FIELDS = [
    "x",
    " 1",
    "1 ",
    "+7",
    "-0",
    "007",
    "1.0",
    "1e3",
    "--1",
    "٣",
    "1 ",
    "a,b",
    '"1"',
]
BAD_FIELDS += [
    "2147483648",
    "9223372036854775808",
    "2023-02-29",
    "2023-1-05",
    "0000-01-01",
]
BAD_FIELDS += ["2023-01-05 ", "20230105", "2023-01-05T00"]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all source tables, with a hot customer, product and order in a third of the rows."""
    rng = Random(seed)
    pick = rng.choice

    def pick_skewed(hot_key: object, values: list) -> object:
        return hot_key if rng.random() < 1 / 3 else pick(values)

    def make_product_key(product_numbers: list) -> str | None:
        number = pick_skewed("P2", product_numbers)
        return (
            pick([None, "AA", "AA-01"])
            if number is None
            else pick(CATEGORY_PREFIXES) + number
        )

    def make_customer(ids: list = IDS[:50]) -> tuple:
        names = pick(FIRST_NAMES), pick(LAST_NAMES)
        return (
            pick_skewed(7, ids),
            pick(NUMBERS),
            *names,
            pick(CODES),
            pick(CODES),
            pick(DATES),
        )

    def make_product(product_numbers: list = PRODUCT_NUMBERS[:-4]) -> tuple:
        attributes = pick(FIRST_NAMES), pick(MONEY_VALUES), pick(CODES)
        return (
            pick(IDS[:12]),
            make_product_key(product_numbers),
            *attributes,
            pick(DATES),
            pick(DATES),
        )

    def make_sale() -> tuple:
        keys = (
            pick_skewed("SO2", ORDER_NUMBERS),
            pick_skewed("P3", PRODUCT_NUMBERS),
            pick_skewed(8, IDS),
        )
        return (
            *keys,
            *rng.choices(INT_DATES, k=3),
            pick(MONEY_VALUES),
            pick(MEASURE_VALUES),
            pick(MONEY_VALUES),
        )

    table_specs = {
        schemas.CUSTOMERS: (150, make_customer),
        schemas.PRODUCTS: (90, make_product),
        schemas.SALES: (400, make_sale),
        schemas.LOCATIONS: (
            50,
            lambda: (_null_safe_replace(pick(NUMBERS), "K", "K-"), pick(COUNTRIES)),
        ),
        schemas.DEMOGRAPHICS: (
            70,
            lambda: (
                _null_safe_replace(
                    pick(NUMBERS), "K", pick(["K", "NASK", "nasK", "NASNASK"])
                ),
                pick(DATES),
                pick(CODES),
            ),
        ),
        schemas.CATEGORIES: (
            9,
            lambda: (
                pick(CATEGORY_IDS),
                pick([None, "A", "a"]),
                pick([None, "B"]),
                pick(CODES),
            ),
        ),
    }

    def generate_with_duplicates(count: int, make_row) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    tables = {
        name: generate_with_duplicates(*spec) for name, spec in table_specs.items()
    }
    delta_specs = {
        schemas.CUSTOMER_DELTA: (schemas.CUSTOMERS, lambda: make_customer(IDS)),
        schemas.PRODUCT_DELTA: (
            schemas.PRODUCTS,
            lambda: make_product(PRODUCT_NUMBERS[:-1]),
        ),
        schemas.SALES_DELTA: (schemas.SALES, make_sale),
    }
    for name, (base_table, make_row) in delta_specs.items():
        rows = generate_with_duplicates(60, make_row) + rng.choices(
            tables[base_table], k=10
        )
        tables[name] = [(*row, pick(EXTRACT_DATES)) for row in rows]

    sources = [*table_specs, schemas.SALES, schemas.CUSTOMERS]
    tables[schemas.EXTRACT_LINES] = [(99, 2, "unknown_source", "a,b")] + [
        (file_id, line_no, source, text)
        for file_id, source in enumerate(sources, start=100)
        for line_no, text in enumerate(
            _generate_csv_lines(rng, generate_with_duplicates(*table_specs[source])),
            start=1,
        )
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _null_safe_replace(text: str | None, old: str, new: str) -> str | None:
    return text and text.replace(old, new)


def _generate_csv_lines(rng: Random, rows: list[tuple]) -> list[str]:
    def format_field(value: object) -> str:
        if rng.random() < 0.05:
            return rng.choice(BAD_FIELDS)
        return "" if value is None else str(value)

    lines = [",".join(map(format_field, row)) for row in rows] + [
        "",
        "   ",
        "\t",
        ",",
        "# note",
    ]
    rng.shuffle(lines)
    return [rng.choice(["", "A,B", lines[0]]), *lines]
