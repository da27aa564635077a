"""Synthetic input tables covering boundary values, nulls, duplicates and hot keys."""

import random
from itertools import product

from tests.made_up import (
    DAY,
    HEADER,
    HOUR,
    make_csv_line,
    make_delivery,
    make_score_log_row,
    make_raw_line_rows,
    payment,
    make_fraud_report,
)
from txnrisk.schema import PCA_COLUMNS, LOGISTIC_REGRESSION, RANDOM_FOREST

TIMES = (
    0,
    59.5,
    3599,
    3600,
    21599,
    21600,
    86399,
    86400,
    172799,
    172800,
    200000.5,
    None,
)
AMOUNTS = (
    -25,
    -1,
    -0.5,
    -0.0,
    0,
    1,
    9.99,
    10,
    49.99,
    50,
    100,
    500,
    999.99,
    1000,
    1000.01,
    None,
)
LABELS = (0, 0, 0, 0, 1, 1, None, 2)


def make_edge_case_payments() -> list[dict]:
    """Generate every pair of boundary time and amount, plus a hot key with a third of the rows."""
    rng = random.Random(1)
    rows = [
        payment(txn_id, time, amount, rng.choice(LABELS), loaded=rng.randrange(3 * DAY))
        for txn_id, (time, amount) in enumerate(product(TIMES, AMOUNTS), start=-5)
    ]
    offsets = (0, 60, 120, 181, 181, 241, 302, 362)
    rows += [
        payment(300 + i, 9000 + offset, 2.5, i % 2) for i, offset in enumerate(offsets)
    ]
    rows += [
        payment(400, v7=None, class_label=1),
        payment(401, **dict.fromkeys(PCA_COLUMNS)),
        payment(2**62, amount=1, class_label=1),
        payment(2**62 + 1, amount=1),
    ]
    rows += rows[::9]
    rows += [payment(500, 7200, 1, class_label=1)] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def make_edge_case_deliveries() -> list[dict]:
    """Generate new payments, updates to existing ones, and one repeatedly redelivered payment."""
    rng = random.Random(2)
    txn_ids = [*range(150, 260), *rng.choices(range(150, 260), k=40), *[777] * 75]
    rows = [
        make_delivery(
            txn_id, 2 * DAY + 61.25 * i, rng.choice(TIMES), rng.choice(AMOUNTS)
        )
        for i, txn_id in enumerate(txn_ids)
    ]
    rows += [
        make_delivery(900, received=DAY),
        make_delivery(901, v3=None),
        make_delivery(500, amount=None),
    ]
    rows += rows[::7]
    return rng.sample(rows, len(rows))


def make_edge_case_reports() -> list[dict]:
    """Generate reports with conflicting labels, tied timestamps, orphan IDs and boundary delays."""
    rng = random.Random(3)
    txn_ids = [*range(140, 230), 500, 777, None, 123456]
    rows = [
        make_fraud_report(
            report_id,
            rng.choice(txn_ids),
            rng.choice((0, 1, 1, None)),
            rng.randrange(40) * DAY,
        )
        for report_id in range(250)
    ]
    delays = (-0.000001, 0, 30 * DAY, 30 * DAY + 0.000001)
    rows += [
        make_fraud_report(1000 + i, 900, 1, DAY + delay)
        for i, delay in enumerate(delays)
    ]
    rows += [make_fraud_report(2000 + i, 500, i % 2, 50 * DAY) for i in range(121)]
    rows += rows[::11]
    return rng.sample(rows, len(rows))


def make_edge_case_scores() -> list[dict]:
    """Generate scores with many ties, failures, same-minute rescoring and single-class models."""
    rng = random.Random(4)
    rows = [
        make_score_log_row(
            rng.randrange(150),
            rng.choice((0, 0, 0, 0.1, 0.5, 1, None, rng.random(), rng.random())),
            rng.choice(LABELS),
            rng.choice(
                (RANDOM_FOREST, RANDOM_FOREST, LOGISTIC_REGRESSION, "Random_Forest")
            ),
            rng.choice((0, HOUR - 60, HOUR, 5 * HOUR)),
            rng.choice(TIMES),
            rng.choice(AMOUNTS),
        )
        for _ in range(600)
    ]
    rows += [
        make_score_log_row(1, 0.9, 1, "only_frauds"),
        make_score_log_row(2, 0.2, 0, "only_legits"),
        make_score_log_row(3, None, 1, "always_failed"),
    ]
    return rows + rows[::13]


def make_edge_case_lines() -> list[dict]:
    """Generate raw CSV lines covering each kind of malformed input that ingestion must detect."""
    valid_numbers = (
        "1e+05",
        "+.5",
        "7.",
        ' "12" ',
        "",
        "1e-999",
        "0" * 250 + "1",
        "1.7e308",
    )
    invalid_numbers = (
        "NaN",
        "Inf",
        "1e999",
        "9" * 400,
        "1d",
        "0x1p3",
        "$5",
        "١٢",
        "1 2",
        '1"2',
        "\t1",
    )
    labels = ('"1"', " 0 ", "", "2", "1.0", "01", "+1", "yes")
    dirty_lines = [
        *(make_csv_line(v1=text) for text in (*valid_numbers, *invalid_numbers)),
        *(make_csv_line(time="7200", label=text) for text in labels),
        *(
            "",
            "  ",
            "# comment",
            HEADER,
            "," * 30,
            make_csv_line() + ",",
            make_csv_line()[:40],
        ),
        make_csv_line(time="", amount="", label="1"),
        make_csv_line(amount="N/A", label="7"),
        make_csv_line() * 400,
    ]
    lines_by_file = {
        "dirty.csv": [HEADER, *dirty_lines],
        "hot.csv": [
            HEADER.replace('"', " ").lower(),
            *[make_csv_line("90000", "1.00", "1")] * 40,
        ],
        "swapped.csv": [HEADER.replace('"V1","V2"', '"V2","V1"'), make_csv_line()],
        "short.csv": [
            HEADER.rsplit(",", 1)[0],
            make_csv_line().rsplit(",", 1)[0],
            make_csv_line(),
        ],
        "long.csv": [HEADER + ",Note", make_csv_line() + ",x", ""],
        "headless.csv": [make_csv_line(), make_csv_line()],
        "blank_start.csv": ["", HEADER, make_csv_line()],
        "huge.csv": [
            HEADER,
            make_csv_line(time="9" * 400, amount="9" * 400),
            make_csv_line(),
        ],
        "header_only.csv": [HEADER],
    }
    rows = make_raw_line_rows(lines_by_file) + make_raw_line_rows(
        {"tail.csv": [HEADER, make_csv_line()]}, 40
    )
    return random.Random(5).sample(rows, len(rows))
