"""Generate small extracts with a high rate of edge cases. All names, keys and malformed lines are synthetic.

The data is skewed: one customer, one product and one order each account for about a third of their table's rows.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from random import Random

from starmart.schema import names
from starmart.sources.feeds import FEED_EXTRACTS, LAYOUTS

HOT_CUSTOMER = "KD000000001"
HOT_PRODUCT = "RG-RO-B0000002"
HOT_ORDER = "ON-HOT"

CATEGORIES = [
    ("RG_RO", "Rigging", "Ropes", "No"),
    ("RG_OL", "Rigging", "Ropes", "No"),
    ("WE_HT", " Outerwear ", "Sun Hats", "yes  "),
    ("WE_PK", "outerwear", "Parkas", "Y"),
    ("CP_TE", "Camp Gear", "T" * 100, "Yes"),
    ("CP_TN", "Camp Gear", "Hidden by an alias", "No"),
    ("AB", "Short", "Short", "No"),
    ("NV_TB", "Navigation", None, "No"),
    ("WN_HU", "Winter", "Huts", "Seasonal"),
    ("zz_na", " ", "Unsorted", None),
]
ALIASES = [("CP_TN", "CP_TE"), ("CP_ZE", "CP_TN"), ("WN_XX", "WN_ZZ")]
SYNONYMS = [
    ("XPO", "Ponurua"),
    ("PONURUA", "Ponurua"),
    ("SÉVRINIE", "Sévrinie"),
    ("xlo", "Lower"),
    ("N/A", "Unknown"),
]
REGIONS = [
    ("Ponurua", "Pacific"),
    ("Sévrinie", "Europe"),
    ("Farland", "F" * 51),
    ("Elsewhere", " polar "),
]

CODES = [
    "RG-RO",
    "RG-OL",
    "WE-HT",
    "WE-PK",
    "CP-TE",
    "CP-TN",
    "CP-ZE",
    "WN-XX",
    "NV-TB",
    "WN-HU",
    "QQ-QQ",
]
COUNTRIES = [
    "xpo ",
    "Ponurua",
    " sévrinie",
    "xlo",
    "n/a",
    "Farland",
    "Elsewhere",
    "elsewhere",
    "Unknown",
    "x" * 101,
]
EDGE_CASE_DATES = [
    *(date(year, 1, 1) for year in (1, 1900, 2003, 2024, 2026)),
    *(date(year, 12, 31) for year in (2000, 2002, 2023, 2025, 9999)),
    date(1582, 10, 10),
    date(2024, 2, 29),
]
EDGE_CASE_AMOUNTS = [
    Decimal(text)
    for text in ("0", "-0.50", "0.01", "9999999999999999.99", "-9999999999999999.99")
]
MALFORMED_FIELDS = [
    *(
        "",
        " ",
        '"',
        '"a',
        "#",
        "\t",
        "a\rb",
        "NULL",
        "+1",
        " 1",
        "1 ",
        "1e3",
        "1.",
        ".5",
        "1.234",
        "-0",
        "007",
        "١٢",
    ),
    *(
        "2147483648",
        "-2147483648",
        "9223372036854775808",
        "-9223372036854775808",
        "1" + "0" * 16,
        "9" * 45,
    ),
    *(
        "0" * 45 + "7",
        "0000-01-01",
        "0001-01-01",
        "2023-02-29",
        "2024-02-29",
        "2024-1-01",
        "2024-01-01T",
    ),
    "1582-10-10",
]
MALFORMED_LINES = [
    "",
    "\r",
    "\r\r",
    " ",
    " \t\r",
    ",",
    ",,,",
    ",,,,,,",
    ",,,,,,,,",
    "a;b;c",
    "\ufeffx,y,z",
    "\0,\0,\0",
]
FILE_NAMES = ["plain.csv", "007", "with space & 100%+.csv", "_a/b={c}[*].csv"]


class ExtractGenerator:
    """Generate reproducible random extracts from a seed."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.orders = [f"ON{number}" for number in range(300)]
        self.customers = [f"KD{number:09}" for number in range(2, 90)] + [
            "É-1",
            "K" * 50,
            "K" * 51,
        ]
        self.products = [f"{code}-{number:03}" for code in CODES for number in range(4)]
        self.products += [
            "WE-HT-C0000003",
            "AB",
            "RG-RO-" + "9" * 45,
            'WE-PK-"A",\n\rB\\',
            "\tWE-PK\t",
        ]

    def extracts(self, num_sales: int = 1500) -> dict[str, list[tuple]]:
        tables = {
            "erp_categories": CATEGORIES,
            "category_aliases": ALIASES,
            "country_synonyms": SYNONYMS,
            "country_regions": REGIONS,
            "crm_customers": self.with_copies(
                [self.customer(record_id) for record_id in range(300)]
            ),
            "erp_customers": [self.demographics(record_id) for record_id in range(220)],
            "erp_locations": self.with_copies(
                [self.location(record_id) for record_id in range(200)]
            ),
            "crm_products": [self.product(record_id) for record_id in range(330)],
            "crm_sales": self.with_copies([self.sale() for _ in range(num_sales)]),
        }
        tables["crm_sales"] += [
            (*line[:-1], self.arrival()) for line in tables["crm_sales"][::20]
        ]
        lines = [
            line
            for feed, extract in FEED_EXTRACTS.items()
            for line in self.files(feed, tables[extract][:400])
        ]
        lines.append(("other", "other.csv", 2, "x"))
        self.random.shuffle(lines)
        return tables | {
            "extract_lines": [(line_id, *line) for line_id, line in enumerate(lines)]
        }

    def mostly(self, default, *edge_cases, rate: float = 0.08):
        return (
            self.random.choice([None, *edge_cases])
            if self.random.random() < rate
            else default
        )

    def text(self, *choices: str):
        value = self.random.choice(choices)
        return self.mostly(
            value, "", "  ", f" {value}  ", value.lower(), f"\u00a0{value}"
        )

    def key(self, hot_key: str, other_keys: list[str]):
        return (
            self.text(hot_key)
            if self.random.random() < 1 / 3
            else self.text(*other_keys)
        )

    def day(self, default: date | None = None):
        return self.mostly(
            default or date(2023, 9, 1) + timedelta(self.random.randrange(730)),
            None,
            None,
            *EDGE_CASE_DATES,
        )

    def arrival(self) -> date:
        base_dates = [
            date(2023, 6, 1),
            date(2024, 1, 1),
            date(2025, 1, 1),
            date(2025, 7, 1),
        ]
        return self.random.choices(base_dates, [8, 4, 4, 1])[0] + timedelta(
            self.random.randrange(-60, 3)
        )

    def money(self, default: Decimal | None = None):
        return self.mostly(
            default or Decimal(self.random.randrange(1, 9)) * Decimal("2.25"),
            *EDGE_CASE_AMOUNTS,
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return self.random.sample(rows + rows[::10], len(rows + rows[::10]))

    def customer(self, record_id: int) -> tuple:
        first_name = self.mostly(self.text("Ana", "Bo", "李"), "😀" * 100, "😀" * 101)
        last_name = self.text("Vale", "Oré", "O'Dune", "Marsh", "Pike", "Quill")
        codes = self.text("M", "F", "Male", "FEMALE", "?", "Unknown"), self.text(
            "S", "M", "Single", "married", "D"
        )
        saved_on = self.day(date(2023, 12, self.random.randrange(1, 4)))
        extracted_on = date(2024, 1, 1) + timedelta(self.random.randrange(-2, 2))
        return (
            record_id,
            self.key(HOT_CUSTOMER, self.customers),
            first_name,
            last_name,
            *codes,
            saved_on,
            extracted_on,
        )

    def demographics(self, record_id: int) -> tuple:
        birth_date = self.day(
            self.random.choice(
                [
                    date(1964, 2, 29),
                    date(1979, 7, 1),
                    date(1994, 6, 1),
                    date(1913, 9, 9),
                ]
            )
        )
        return (
            record_id,
            self.key(HOT_CUSTOMER, [*self.customers, "ERP-ONLY"]),
            birth_date,
            self.text("Male", "f", "x"),
        )

    def location(self, record_id: int) -> tuple:
        return (
            record_id,
            self.key(HOT_CUSTOMER, [*self.customers, "NOBODY"]),
            self.text(*COUNTRIES),
        )

    def product(self, record_id: int) -> tuple:
        name = self.mostly(self.text("Rope", "Hat", "Tent"), "n" * 200, "n" * 201)
        product_line = self.mostly(
            self.text("R ", "M ", "S ", "T ", "X"), "l" * 51, rate=0.04
        )
        start_date = self.mostly(
            self.day(), date(2024, 3, 1), date(2024, 3, 1), date(2024, 3, 31), rate=0.2
        )
        end_date = self.random.choice([None, start_date, self.day(), self.day()])
        extracted_on = date(2024, 1, 1) + timedelta(self.random.randrange(-2, 2))
        return (
            record_id,
            self.key(HOT_PRODUCT, self.products),
            name,
            self.money(),
            product_line,
            start_date,
            end_date,
            extracted_on,
        )

    def sale(self) -> tuple:
        order_id = self.mostly(
            self.key(HOT_ORDER, self.orders), "O" * 20, "O" * 21, rate=0.03
        )
        foreign_keys = self.key(HOT_CUSTOMER, [*self.customers, "STRANGER"]), self.key(
            HOT_PRODUCT, [*self.products, "ZZ-1"]
        )
        order_date = date(2023, 9, 1) + timedelta(self.random.randrange(730))
        ship_date, due_date = (
            self.day(order_date + timedelta(self.random.randrange(-4, 12)))
            for _ in range(2)
        )
        quantity = self.random.choice([-1, 0, 1, 1, 2, 3])
        price = Decimal(self.random.randrange(100, 999)) / 100
        measures = (
            self.mostly(quantity, 2**31 - 1, -(2**31)),
            self.money(price * quantity),
            self.money(price),
        )
        return (
            order_id,
            *foreign_keys,
            self.day(order_date),
            ship_date,
            due_date,
            *measures,
            self.arrival(),
        )

    def files(self, feed: str, rows: list[tuple]) -> list[tuple]:
        header = ",".join(names(LAYOUTS[feed]))
        lines = [
            (feed, "header_only.csv", 1, header),
            (feed, "headless.csv", 2, self.line(feed, rows[0])),
        ]
        header_variants = [
            f"{header.upper()}\r",
            "",
            self.line(feed, rows[0]),
            f" {header}",
        ]
        for index, (file_name, first_line) in enumerate(
            zip(FILE_NAMES, header_variants)
        ):
            file_lines = [
                first_line,
                *(self.line(feed, row) for row in rows[index :: len(header_variants)]),
                first_line,
                *MALFORMED_LINES,
            ]
            lines += [
                (feed, file_name, line_number, text)
                for line_number, text in enumerate(file_lines, start=1)
            ]
        return lines

    def line(self, feed: str, row: tuple) -> str:
        fields = (
            "" if value is None else str(value).replace("\n", "")
            for value in row[: len(LAYOUTS[feed])]
        )
        fuzzed_fields = (
            self.mostly(field, *MALFORMED_FIELDS, rate=0.1) or "" for field in fields
        )
        return ",".join(fuzzed_fields) + self.random.choice(["", "\r"])
