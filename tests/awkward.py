"""Generators for small tables made up mostly of edge cases. All data, valid or not, is synthetic.

Values are sampled from short lists of boundary cases, so duplicates are common, and the first value
of each list appears in about a third of the rows. Only keys and required values are guaranteed to
be valid.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

TODAY = date(2024, 6, 1)

BRANCHES = [f"B{n}" for n in (1, 2, 3, 4, 5, 10)]
EMPLOYEE_IDS = [f"E{n}" for n in (104, 1, 2, 3, 4, 5, 6, 7, 1040)]
MEMBERS = ["C104", "C10400", "C" * 15, *(f"C{n}" for n in range(20))]
ISBNS = ["990-0-041-27731-1", "I" * 30, "", "i-1", "I1", *(f"I-{n}" for n in range(20))]
LOAN_IDS = [f"IS{n}" for n in range(5, 305)]

TITLES = [
    "Plain",
    " plain ",
    "PLAIN",
    'A "b", c',
    "back\\",
    "100% %s",
    "007",
    "",
    "  ",
    "it's",
]
TITLES += ["Élan  vital", "élan vital", "élan vital", "📚" * 60, "～", "tab\t", None]
NAMES = ["Ona Vel", "ona  vel ", "Tiv Zan", "TIV ZAN", "", None]
ADDRESSES = [
    "1 Mill Row",
    " 1 mill  row",
    "2 Quay",
    "3 Rise",
    "4 Walk",
    "5 Lane",
    "x" * 60,
    "",
    None,
]
OVERSIZED_TEXTS = [
    "y" * 61,
    "y" * 60 + "   ",
    "y" * 57 + " " * 9,
    "📚" * 61,
    "y" * 60 + "\t",
    "z" * 4000,
]
CATEGORIES = ["History", "history", "History ", "Crime", "", None]
STATUS_VALUES = ["yes", "yes", "yes", "no", "Yes", "no ", "", None]
PRICES = [5.5, 6.0, 0.0, 2.5, 0.125, 42.25, None]
# Boundary ages around the due date, the grace period, one year, and the maximum fine.
AGES_IN_DAYS = [
    61,
    60,
    62,
    0,
    -3,
    30,
    31,
    32,
    72,
    71,
    92,
    93,
    153,
    152,
    180,
    181,
    395,
    396,
    900,
]
AGES_IN_DAYS += [10_029, 10_030, None]
DATE_TEXTS = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31", None]
BAD_DATES = [
    "2023-02-29",
    "0000-01-01",
    "2024-1-01",
    "2024-01-01 ",
    "2024-01-01T00",
    "",
]
NUMBER_TEXTS = [
    "5.50",
    "-0.005",
    "007",
    "9999.994",
    "0." + "9" * 50,
    "0" * 50 + "1",
    None,
]
BAD_NUMBERS = ["9999.995", "-10000", "1" * 50, "1e3", "+1", ".5", "5.", "NaN", "１", ""]


class _RandomSampler(random.Random):
    def pick(self, values: Sequence, *rare_values):
        if rare_values and self.random() < 0.12:
            return self.choice(rare_values)
        return values[0] if self.random() < 0.33 else self.choice(values)

    def key(self, keys: Sequence[str]) -> str | None:
        base_key = self.choice(keys)
        return self.pick(
            keys,
            None,
            "unknown",
            base_key.lower(),
            base_key.replace("-", ""),
            f"{keys[0]} ",
        )

    def day(self, offset_days: int = 0) -> date | None:
        age = self.pick(AGES_IN_DAYS)
        return None if age is None else TODAY - timedelta(days=age - offset_days)

    def moment(self) -> datetime:
        """Sample a timestamp near midnight, the 30-minute session gap, or an hour skipped by DST."""
        start = self.choice(
            [datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 31, 23, 30)]
        )
        return start + timedelta(
            minutes=30 * self.randrange(5), microseconds=self.randrange(2)
        )

    def at_least_once(self, rows: list[tuple]) -> list[tuple]:
        return self.sample(rows + rows[::5], len(rows) + len(rows[::5]))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = _RandomSampler(seed)
    stored_tables = _generate_stored_tables(rng)
    feeds = {
        **_generate_feeds(rng, stored_tables),
        "import_lines": _generate_import_lines(rng, stored_tables),
    }
    # Add an old, returned loan with a paid fine, which random sampling almost never produces.
    stored_tables["issued_status"].append(
        ("settled", "C1", "Plain", date(2022, 1, 5), "I-1", "E1")
    )
    stored_tables["return_status"].append(
        ("RS-settled", "settled", None, date(2022, 4, 1), None)
    )
    stored_tables["fines"].append((1, "settled", date(2022, 3, 7), "31.00", True))
    return stored_tables | feeds


def _generate_stored_tables(rng: _RandomSampler) -> dict[str, list[tuple]]:
    loans = [
        (
            key,
            rng.key(MEMBERS),
            rng.pick(TITLES),
            rng.day(),
            rng.key(ISBNS),
            rng.key(EMPLOYEE_IDS),
        )
        for key in LOAN_IDS
    ]
    return {
        "branch": [
            (key, rng.key(EMPLOYEE_IDS), "1 High Street", "+0123") for key in BRANCHES
        ],
        "employees": [
            (
                key,
                rng.pick(NAMES),
                "Clerk",
                rng.pick([1.005, 1e21, -2.675]),
                rng.key(BRANCHES),
            )
            for key in EMPLOYEE_IDS
        ],
        "books": [(key, *_generate_book_values(rng)) for key in [*ISBNS, "never lent"]]
        + [("nan", "Odd", "Odd", float("nan")), ("inf", "Odd", "Odd", float("inf"))],
        "members": [
            (key, rng.pick(NAMES), rng.choice(ADDRESSES), rng.pick(registration_dates))
            for key in [*MEMBERS, "idle"]
            for registration_dates in [
                ["2021-06-01", "2021-11-28", "2021-11-29", "2024-04-30", None]
            ]
        ],
        "issued_status": loans,
        "return_status": [
            (f"RS{n}", rng.key(LOAN_IDS), None, rng.day(rng.choice([0, 60, 61])))
            + (rng.pick([None], *ISBNS[:3], "unknown"),)
            for n in range(300)
        ]
        + [(f"early{n}", f"N{n}") for n in range(0, 60, 3)],
        "fines": [
            (3 * n, rng.key(LOAN_IDS) or "gone", rng.day(61) or TODAY)
            + (rng.pick(["31.00", "0.00", "9999.99"]), rng.pick([False, True, None]))
            for n in range(60)
        ],
    }


def _generate_book_values(rng: _RandomSampler, *oversized_titles: str) -> tuple:
    status = rng.pick(STATUS_VALUES, *(["yes  ", "maybe"] if oversized_titles else []))
    title = rng.pick(TITLES, *oversized_titles)
    category = rng.pick(CATEGORIES)
    return title, category, rng.pick(PRICES), status, rng.pick(NAMES), rng.pick(NAMES)


def _generate_feeds(
    rng: _RandomSampler, stored_tables: dict[str, list[tuple]]
) -> dict[str, list[tuple]]:
    new_ids = [f"N{n}" for n in range(60)]
    edge_case_ids = [None, "", "IS5", "N" * 15, "N" * 16, "N" * 15 + " "]
    new_isbns = [f"new-{n}" for n in range(60)]
    edge_case_isbns = [
        None,
        *ISBNS[:8],
        "I" * 30 + " ",
        "J" * 30,
        "J" * 30 + "  ",
        "J" * 31,
    ]
    intake_rows = [
        (
            rng.pick(new_isbns, *edge_case_isbns),
            *_generate_book_values(rng, *OVERSIZED_TEXTS),
        )
        for _ in range(99)
    ]
    intake_rows += [("K" * 31,), ("K" * 30,), ("K" * 30 + " ",)]
    deletable_tables = [
        "issued_status",
        "members",
        "books",
        "employees",
        "branch",
        "fines",
    ]
    return {
        "issue_requests": rng.at_least_once(
            [
                (n, rng.pick(new_ids, *edge_case_ids), rng.key(MEMBERS), rng.key(ISBNS))
                + (rng.key(EMPLOYEE_IDS), rng.moment())
                for n in range(150)
            ]
        ),
        "book_intake": [
            (n, rng.pick(range(50)), *row)
            for n, row in enumerate(intake_rows + stored_tables["books"][-5:])
        ],
        "address_changes": rng.at_least_once(
            [
                (
                    n,
                    rng.key(MEMBERS),
                    rng.pick(ADDRESSES, *OVERSIZED_TEXTS),
                    rng.moment(),
                )
                for n in range(70)
            ]
        ),
        "delete_requests": rng.at_least_once(
            [
                (n, rng.pick([table], None, table.upper()), rng.key(keys))
                for n, table in enumerate(
                    rng.pick(deletable_tables) for _ in range(300)
                )
                for keys in [[str(row[0]) for row in stored_tables[table]]]
            ]
        ),
    }


def _generate_import_lines(
    rng: _RandomSampler, stored_tables: dict[str, list[tuple]]
) -> list[tuple]:
    def random_key(table: str) -> str | None:
        new_keys = [f"{table[:2]}{n}" for n in range(25)]
        existing_keys = [row[0] for row in stored_tables[table][:40]]
        return rng.pick(
            rng.choice([new_keys, existing_keys]),
            None,
            "",
            "k" * 15,
            "k" * 15 + " ",
            "k" * 31,
        )

    def random_text() -> str | None:
        return rng.pick([*TITLES, "NULL"], *OVERSIZED_TEXTS)

    def random_date() -> str | None:
        return rng.pick(DATE_TEXTS, *BAD_DATES)

    def random_number() -> str | None:
        return rng.pick(NUMBER_TEXTS + BAD_NUMBERS[:3], *BAD_NUMBERS)

    def random_loan() -> list:
        return [
            random_key("issued_status"),
            random_key("members"),
            random_text(),
            random_date(),
            random_key("books"),
            random_key("employees"),
        ]

    def random_return() -> list:
        generated_row = [
            random_key("return_status"),
            random_key("issued_status"),
            random_text(),
            random_date(),
            random_key("books"),
        ]
        return rng.pick(
            [generated_row], list(rng.choice(stored_tables["return_status"]))
        )

    def random_fine_slip() -> list:
        paid = rng.pick(["true", "false", None], "TRUE", "1", "")
        return [random_key("issued_status"), random_number(), random_date(), paid][
            : rng.choice([2, 3, 4])
        ]

    row_factories = {
        "branch": lambda: [
            random_key("branch"),
            random_key("employees"),
            "2 Quay",
            "+0456",
        ],
        "employees": lambda: [
            random_key("employees"),
            "Ona",
            None,
            random_number(),
            random_key("branch"),
        ],
        "books": lambda: [
            random_key("books"),
            random_text(),
            "History",
            random_number(),
            "yes  ",
            random_text(),
            None,
        ],
        "members": lambda: [
            random_key("members"),
            random_text(),
            random_text(),
            random_date(),
        ],
        "member_values": lambda: [
            random_key("members"),
            random_text(),
            random_text(),
            random_date(),
        ],
        "issued_status": random_loan,
        "return_status": random_return,
        "return_slips": lambda: [
            random_key("return_status"),
            random_key("issued_status"),
            random_date(),
        ],
        "fine_slips": random_fine_slip,
    }
    lines = [
        (
            f"{kind}.txt",
            kind,
            line_no,
            _generate_line(rng, make_row(), kind == "member_values"),
        )
        for kind, make_row in row_factories.items()
        for line_no in range(1, 120)
    ]
    return [
        (line_id, *line) for line_id, line in enumerate(rng.sample(lines, len(lines)))
    ]


def _generate_line(rng: _RandomSampler, values: list, as_tuple: bool) -> str:
    quote = "'" if as_tuple else '"'
    tokens = [
        (
            "NULL"
            if value is None
            else quote + str(value).replace(quote, quote * 2) + quote
        )
        for value in rng.pick([values], values[:-1], [*values, "extra"])
    ]
    if as_tuple:
        line = (
            f"({rng.choice([',', ',  ']).join(tokens)}){rng.choice([',', ';', ',  '])}"
        )
    else:
        line = ",".join(tokens)
    malformed_lines = [
        "",
        line[:-2],
        f" {line}",
        f"{line},",
        f"{line}\n",
        line.replace(quote, "", 2),
    ]
    return rng.pick([line], *malformed_lines, line.replace("NULL", "null"))
