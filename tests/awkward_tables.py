"""Small synthetic input tables that cover edge cases.

Every table is skewed, with a third of its rows belonging to one borrower. The data includes tied
dates, duplicate rows, frequent nulls, negative or very long terms, and malformed strings.
"""

import random
from datetime import date, datetime, timedelta

SKEWED_BORROWER_ID = 2**62 + 7
BORROWERS = [SKEWED_BORROWER_ID] * 12 + list(range(-3, 21))
NEVER_PAID = date(2200, 1, 1)

BAD_DATES = [
    None,
    "",
    r"\N",
    "0000-00-00",
    "n/a",
    "2018-02-30",
    "2018-3-5",
    "2018-03-05 ",
    "2018",
]
BAD_AMOUNTS = [None, "", r"\N", "n/a", "NaN", "Infinity", "1e999", "12d", "1,5"]
PROVINCES = [
    None,
    "",
    "p01",
    "P01",
    "p01 ",
    " p01",
    "p02",
    'a,"b"',
    "x=y",
    "两\r\n行",
    "back\\",
]
TAGS = [
    "10",
    "7",
    "VIP",
    "vip",
    "新客",
    "app-v2",
    "web 端",
    "ΩMEGA",
    "a_b",
    "",
    " ",
    "nan",
    "305",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_date() -> date:
        return date(2018, 1, 30) + timedelta(
            choice([0, 1, 2, 30, 31, 59, 60, 61, 62, 90, 121, 150])
        )

    def make_loan(listing_id: int) -> tuple:
        auditing_date = random_date()
        due_date = auditing_date + timedelta(
            choice([28, 30, 30, 31, 31, 31, 0, -2, 9, 45])
        )
        return (
            listing_id,
            choice([*BORROWERS, 99]),
            auditing_date,
            due_date,
            choice([0.0, 33.33, 250.0, 1e7, -5.0]),
        )

    def make_repayment(due_date: date) -> tuple:
        repay_date = due_date - timedelta(
            choice([0, 0, 0, 1, 2, 15, 31, 32, 70, -1, -40])
        )
        if rng.random() < 0.25:
            return choice(BAD_DATES), choice([*BAD_AMOUNTS, "5"])
        return repay_date.isoformat(), choice(
            ["33.33", "250", "-0.0", "0", "1e3", ".5", choice(BAD_AMOUNTS)]
        )

    def make_loan_terms() -> tuple:
        rate = choice(
            [None, 0.0, 6.5, 6.5, 7.2, 7.2, 9.0, round(rng.uniform(5, 12), 3)]
        )
        return (
            choice([None, 3, 6, 6]),
            rate,
            choice([None, 0.0, 0.1, 0.1, 990.0, 1e6 + rng.random()]),
        )

    def make_instalment() -> tuple:
        listing_id, user_id, *_ = choice(loans)
        due_date = random_date()
        repay_date = choice([NEVER_PAID, due_date, random_date(), random_date()])
        amounts_by_user = {0: [None], 1: [0.1], 2: [1e4 + 0.25, 1e4 + 0.5, 1e4 + 2]}
        amount = choice(
            amounts_by_user.get(
                user_id, [None, 10.0, 10.0, round(rng.uniform(-9, 900), 2)]
            )
        )
        return (
            user_id,
            listing_id,
            choice([1, 1, 1, 2, 0]),
            due_date,
            amount,
            repay_date,
            amount,
        )

    def make_event() -> tuple:
        midnight = datetime.combine(random_date(), datetime.min.time())
        event_time = midnight + timedelta(
            hours=choice([0, 6, 13]), microseconds=choice([0, -1])
        )
        # This local time does not exist in the test session's time zone (daylight saving gap).
        dst_gap_time = datetime(2018, 3, 11, 2, 30)
        return (
            choice(BORROWERS),
            choice([event_time] * 8 + [None, dst_gap_time]),
            choice([1, 2, 3, None, 99]),
        )

    def make_profile() -> tuple:
        registration_date = choice([None, date(2016, 1, 1), date(2017, 5, 1)])
        demographics = choice([None, "男", "女"]), choice(
            [None, 0, 24, 25, 30, 49, 50, 118]
        )
        return (
            choice(BORROWERS),
            registration_date,
            *demographics,
            *rng.choices(PROVINCES, k=3),
            random_date(),
        )

    def make_tag_snapshot() -> tuple:
        taglist = "|".join(rng.choices(TAGS, k=choice([0, 1, 4, 9, 9, 900])))
        return choice(BORROWERS), choice([taglist] * 4 + [None]), random_date()

    def generate_with_duplicates(make_row, count: int) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    listing_ids = rng.sample([*range(-20, 200), *range(2**60, 2**60 + 60)], 260)
    loans = [make_loan(listing_id) for listing_id in listing_ids[:163]]
    train_loans, test_loans = loans[:123], loans[123:]
    listings = loans[6:-4] + [make_loan(listing_id) for listing_id in listing_ids[163:]]
    return {
        "loan_train": [row + make_repayment(row[3]) for row in train_loans],
        "loan_test": test_loans,
        "listing_info": [row[:3] + make_loan_terms() for row in listings],
        "user_repay_logs": generate_with_duplicates(make_instalment, 300),
        "user_behavior_logs": generate_with_duplicates(make_event, 400),
        "user_info": generate_with_duplicates(make_profile, 70),
        "user_taglist": generate_with_duplicates(make_tag_snapshot, 110),
        "forecast_template": [
            (row[0], row[3] - timedelta(days_early))
            for row in test_loans[3:] + train_loans[:2]
            for days_early in rng.choices(range(-3, 36), k=40)
        ],
        "portfolio_loans": generate_with_duplicates(
            lambda: (choice([5] * 20 + list(range(40))), choice(listing_ids)), 200
        ),
    }
