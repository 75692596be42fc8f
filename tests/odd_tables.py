"""Small input tables of edge-case rows. All data, including the corrupted text, is synthetic.

Every large table is skewed: one key or value accounts for about a third of the rows.
"""

from datetime import datetime, timedelta
from math import inf, nan
from random import Random

HEADER = "Invoice;StockCode;Description;Quantity;InvoiceDate;Price;Customer ID;Country"
LATEST_TIMESTAMP = datetime(2023, 4, 20, 12, 30)
HOT_CUSTOMER = 7


def make_invoice_line(
    invoice="900",
    stock_code="10002",
    description="TEA TRAY",
    quantity=2,
    invoice_date="07.03.2023 09:05",
    price=1.5,
    customer_id=1,
    country="Averland",
) -> tuple:
    """Build an invoice line with valid defaults for any fields not overridden."""
    return (
        invoice,
        stock_code,
        description,
        quantity,
        invoice_date,
        price,
        customer_id,
        country,
    )


def to_feed_rows(lines: list[tuple]) -> list[tuple]:
    """Convert invoice lines to feed rows by prepending a delivery ID and timestamp."""
    return [
        (i, LATEST_TIMESTAMP + timedelta(minutes=i), *row)
        for i, row in enumerate(lines)
    ]


def as_text(row: tuple) -> str:
    """Serialize a row as a semicolon-delimited export line."""
    fields = ["" if value is None else str(value) for value in row]
    return ";".join('"' + f.replace('"', '""') + '"' if ";" in f else f for f in fields)


BAD_DATES = [
    *(
        None,
        "",
        "31.04.2023 10:00",
        "29.02.2023 10:00",
        "07.03.2023 24:00",
        "07.03.2023 9:60",
    ),
    *("07.03.2023 9:5", "07.03.23 09:05", "07.03.2023  09:05", " 07.03.2023 09:05"),
    *(
        "07.03.2023 09:05\n",
        "07.03.2023 09:05:00",
        "2023-03-07 09:05",
        "007.03.2023 09:05",
    ),
    *("00.00.0000 00:00", "٠٧.٠٣.٢٠٢٣ ٠٩:٠٥", "07.13.2023 09:05"),
]

EDGE_CASE_LINES = [
    *(make_invoice_line(invoice_date=text) for text in BAD_DATES),
    *(make_invoice_line(invoice=text) for text in (None, "", "C1", "c1", " C1", "A1")),
    *(
        make_invoice_line(stock_code=text)
        for text in (None, "", "m", "Post", " POST", "bank charges", "DOTS")
    ),
    *(
        make_invoice_line(quantity=number)
        for number in (None, 0, -1, 2**31 - 1, -(2**31))
    ),
    *(
        make_invoice_line(price=number)
        for number in (None, 0.0, -0.5, nan, nan, inf, -inf, 1e-9, 1e12)
    ),
    *(
        make_invoice_line(description=text)
        for text in (None, None, "TEA TRAY ", 'A;"B"', "茶" * 5000)
    ),
    *(
        make_invoice_line(customer_id=number)
        for number in (None, None, -5, 0, 2**63 - 1)
    ),
    *[make_invoice_line(invoice="C2", invoice_date="01.01.2024 10:00")] * 3,
    (None,) * 8,
    # The latest timestamp, the cutoff, one minute before the cutoff, and a time in the DST gap.
    make_invoice_line("901", invoice_date="20.04.2023 12:30", customer_id=2),
    make_invoice_line("902", invoice_date="21.03.2023 12:30", customer_id=-5),
    make_invoice_line("903", invoice_date="21.3.2023 12:29", customer_id=0),
    make_invoice_line("903", invoice_date="26.03.2023 2:30", customer_id=3),
]

MALFORMED_EXPORT_LINES = [
    *(
        "",
        "\r",
        "\r\r",
        ";;;;;;;",
        '"";"";"";"";"";"";"";""',
        HEADER,
        "1;2;3",
        ";;;;;;;;",
    ),
    *('1;A;"open;2;d;1.5;7;X', '1;A;"shut"x;2;d;1.5;7;X', '1;A;";2;d;1.5;7;X'),
    *('1;A;7" PLATE;2;d;1.5;7;X', '1;A;"""";2;d;1.5;7;X', '1;A; "x";2;d;1.5;7;"X"\r'),
    *(
        f"1;A;B;{n};d;1.5;7;X"
        for n in ("+2", "2.0", " 2", "-0", "2147483648", "-2147483648", "٢")
    ),
    *(
        f"1;A;B;2;d;{p};7;X"
        for p in ("1,5", "nan", ".5", "5.", "1e3", "-1.50", '"2.5"')
    ),
    *(f"1;A;B;2;d;1.5;{c};X" for c in ("7.0", "7.00", "-7", "9" * 18, "1" * 19, "007")),
    "1;A;B;two;d;free;guest;X",
]


def purchases(
    rng: Random, n_invoices: int, start_day: int, end_day: int
) -> list[tuple]:
    """Generate invoice lines at day offsets ``[start_day, end_day)`` from ``LATEST_TIMESTAMP``."""
    lines = []
    for _ in range(n_invoices):
        customer_id = (
            HOT_CUSTOMER if rng.random() < 1 / 3 else int(200 * rng.random() ** 2)
        )
        timestamp = LATEST_TIMESTAMP + timedelta(
            minutes=rng.randrange(start_day * 1440, end_day * 1440)
        )
        invoice = str(rng.randrange(3000))
        date = f"{timestamp:%d.%m.%Y %H:%M}"
        for code in rng.sample(range(50), rng.randint(1, 3)):
            quantity = int(rng.paretovariate(1))
            price = round(rng.lognormvariate(1, 1), 2)
            lines.append(
                make_invoice_line(
                    invoice, str(code), "MUG", quantity, date, price, customer_id
                )
            )
    return lines


def customers(rng: Random) -> list[tuple]:
    rows = []
    for customer_id in range(-3, 420):
        recency = rng.randint(1, 300)
        frequency = int(rng.paretovariate(1.2))
        monetary = round(frequency * rng.lognormvariate(3, 1))
        interval = recency if frequency == 1 else rng.randrange(400) / 4
        if customer_id % 3 == 0:
            recency = 40
            frequency = 1
            monetary = 19.9
            interval = 40.0
        will_return = int(rng.random() < 25 / (30 + recency))
        rows.append((customer_id, recency, frequency, monetary, interval, will_return))
    return rows + [
        (1000, None, 1, 5.0, 5.0, 1),
        (1001, 5, None, 5.0, 5.0, 0),
        (1002, 5, 1, inf, 5.0, 1),
        (1003, 5, 1, nan, 5.0, 0),
        (1004, 5, 1, 5.0, nan, 1),
        (1005, 5, 1, 5.0, -inf, None),
        (1006, 5, 1, -900.0, 5.0, None),
        (1007, 5, 1, 0.0, 5.0, 2),
        (1008, 5, 1, -0.0, 5.0, 0),
        (1009, 5, 1, 0.0, 5.0, 1),
        (2**62, 0, 5000, 3e8, 0.0, 1),
    ]


def generate_assignments(rng: Random) -> list[tuple]:
    rows = [
        (c, "tier", rng.choice([0, 0, 1, 2, None])) for c in range(-3, 1010) if c % 11
    ]
    rows += [(c, "lifecycle", c % 3) for c in range(420)]
    rows += [(c, "legacy", {1: 1, 2: 2, 4: 2, 5: 2**40}.get(c, 0)) for c in range(420)]
    rows += [(c, "Tier ", 5) for c in range(30)] + [
        (1, "unused", None),
        (99999, "it's", 1),
    ]
    return rows + rows[::7] + [rows[5]] * 900


def scores(rng: Random) -> list[tuple]:
    edge_case_scores = [0.5, 0.0, 1.0, -1.0, 1.5, nan, None, 1e-300, 0.5 + 1e-15]
    rows = []
    for scheme, n_segments in (("global", 1), ("tier", 3), ("legacy", 25)):
        for model in (
            "logistic",
            "forest",
            "boosting",
            "deep_boosting",
            "Forest",
            "guess",
        ):
            for balanced, customer_id in (
                (b, c) for b in (False, True) for c in range(40)
            ):
                score = rng.choice([0.25, rng.random(), rng.choice(edge_case_scores)])
                actual = rng.choice([0, 0, 0, 1, 1, None, 2])
                rows.append(
                    (
                        customer_id,
                        scheme,
                        customer_id % n_segments,
                        balanced,
                        model,
                        actual,
                        score,
                    )
                )
    return rows + rows[::9] + [(1, "lone", 0, True, "forest", 0, 0.1)]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = Random(1)
    valid_lines = purchases(rng, 900, -300, 0)
    lines = valid_lines + EDGE_CASE_LINES + valid_lines[::10]
    feed_lines = purchases(rng, 200, -50, 45) + EDGE_CASE_LINES + valid_lines[:40]
    feed_lines += [
        # The last minute of the next window, one minute later, a new customer and a mistyped year.
        make_invoice_line(
            "950", invoice_date="20.05.2023 12:30", customer_id=2**63 - 1
        ),
        make_invoice_line("950", invoice_date="20.05.2023 12:31", customer_id=-5),
        make_invoice_line("951", invoice_date="01.05.2023 08:00", customer_id=5000),
        make_invoice_line("952", invoice_date="01.05.0023 08:00", customer_id=5000),
    ]
    export_files = {
        "first.csv": [HEADER, *map(as_text, lines[:1200]), *MALFORMED_EXPORT_LINES],
        "second.csv": [
            "\ufeff" + HEADER,
            *(as_text(row) + "\r" for row in lines[1000:]),
        ],
        "blank.csv": [HEADER],
    }
    return {
        "invoice_lines": lines,
        "export_lines": [
            (f, *row) for f, text in export_files.items() for row in enumerate(text, 1)
        ],
        "invoice_feed": to_feed_rows(feed_lines + feed_lines[::8])
        + to_feed_rows(feed_lines)[::13],
        "customer_features": customers(rng),
        "customer_segments": generate_assignments(rng),
        "score_log": scores(rng),
        "segment_names": [
            ("tier", 0, "Key accounts", 2),
            ("tier", 1, None, 2),
            ("tier", 9, "Retired", 1),
            ("lifecycle", 2, "Habitués", None),
            ("lifecycle", 1, "", 1),
        ],
        "profile_centres": [
            (9, 1.0, -0.4, -0.4, 1.0),
            (4, 1.0, -0.4, -0.4, 1.0),
            (2, -0.5, 0.0, 0.0, -0.5),
            (3, -0.5, 2.5, 2.5, -0.5),
            (6, 90.0, 90.0, 90.0, 90.0),
            (1, nan, 0.0, 0.0, 0.0),
        ],
    }
