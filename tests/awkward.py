"""Generate random low-cardinality tables so that ties, nulls, duplicates and boundary values occur together.

All data here, including the corrupted text, is synthetic.
"""

import random
from datetime import timedelta

from tests.support import at, day
from walletlake.schemas import FEEDS

BATCH_DATES = [
    day("2021-11-01") + timedelta(offset)
    for offset in (-2, 0, 0, 0, 1, 2, 3, 6, 7, 13, 14, 29, 30, 44, 45, 62)
]

_BASE_TIMESTAMPS = [
    "2021-11-01",
    "2021-11-02",
    "2021-11-08",
    "2021-12-01",
    "2021-12-05 23:59:59",
    "1970-01-01",
]
_BASE_TIMESTAMPS += ["2021-11-07 01:30:00", "2022-03-13 02:10:00"]
_OFFSET_SECONDS = [
    0,
    0,
    0,
    -0.000001,
    0.75,
    600,
    600.000001,
    1800,
    1800.000001,
    3600,
    -1800.5,
]

EDGE_CASE_CODES = [
    *(
        "v1",
        "V1 ",
        'V"1',
        "V,1\\",
        "V\N{LATIN SMALL LETTER E WITH ACUTE}",
        "Ve\N{COMBINING ACUTE ACCENT}",
    ),
    *(
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "",
        "#V",
        "'V' OR 1",
        "x" * 1000,
    ),
]
MALFORMED_CELLS = [
    *(
        " 1",
        "1 ",
        "+7",
        "-0",
        "007",
        "1.0",
        "1e3",
        "١",
        "2147483648",
        "9223372036854775808",
        "NULL",
        '"5"',
        "-",
    ),
    *(
        "2021-02-30",
        "2021-1-1",
        "2021",
        "0000-01-01",
        "0001-01-01",
        "2020-02-29",
        "2021-11-01T10:00:00",
    ),
    *(
        "2021-11-01 24:00:00",
        "2021-11-01 23:59:60",
        "2021-11-01 10:00:00.1234567",
        "2021-11-01 10:00:00Z",
    ),
    *(
        "2021-11-01 10:00",
        "2021-11-01 10:00:00.",
        "1582-10-10 00:00:00.1",
        "\x00\x00",
        "a\rb",
        "\\",
        '"',
        " ",
    ),
]


def generate_edge_case_tables(
    seed: int, num_rows: int = 1200
) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    user_ids = [*range(1, 60), -3, 2**40, 2**63 - 1]
    codes = [*(f"V{i}" for i in range(150)), *EDGE_CASE_CODES]

    def choice_or_null(*values):
        return None if rng.random() < 0.12 else rng.choice(values)

    def random_user_id():
        return 7 if rng.random() < 0.3 else choice_or_null(*user_ids)

    def random_timestamp():
        return choice_or_null(
            at(rng.choice(_BASE_TIMESTAMPS))
            + timedelta(seconds=rng.choice(_OFFSET_SECONDS))
        )

    def random_activity_date():
        return choice_or_null(
            *BATCH_DATES,
            *(
                day("2021-11-01") - timedelta(days_ago)
                for days_ago in (29, 30, 90, 173, 180, 181) * 3
            ),
        )

    def random_id_array(*values):
        return choice_or_null(
            [choice_or_null(*values) for _ in range(rng.choice([0, 1, 3, 12, 12]))]
        )

    def random_status():
        return choice_or_null(*["GIVEN", "USED"] * 6, "used", "USED ", "REVOKED")

    def make_user_update():
        birthdate = choice_or_null(
            day("2006-12-31"), day("1980-01-01"), day("2030-05-05")
        )
        return (
            random_user_id(),
            birthdate,
            choice_or_null(1, 2, 3, 9),
            choice_or_null(1, 1, 2, 3, 4, 9),
            choice_or_null(random_timestamp(), random_timestamp(), None),
        )

    def make_transaction():
        return (
            choice_or_null("t1", "T1", "t1 ", *(f"t{i}" for i in range(200))),
            choice_or_null(1, 1, 1, 1, 1, 0, 2),
            random_user_id(),
            random_timestamp(),
            choice_or_null(*range(10, 20)),
            choice_or_null(1, 2, 3, 3, 3, 4, 6, 9),
            choice_or_null(0, -50, 100, 100, 250, 2**31 - 1),
            choice_or_null(1, 2, 3),
        )

    def make_voucher_event():
        code = "PUBLIC" if rng.random() < 0.15 else choice_or_null(*codes)
        owner_id = (
            user_ids[codes.index(code) % len(user_ids)]
            if code in codes and rng.random() < 0.96
            else random_user_id()
        )
        return (
            owner_id,
            code,
            random_status(),
            choice_or_null(1, 2, 2, 3, 4, 5, 6, 9),
            random_timestamp(),
        )

    def make_feed(row_factory):
        rows = [row_factory() for _ in range(num_rows)]
        return [
            (*values, rng.choice(BATCH_DATES))
            for values in rows + rng.choices(rows, k=num_rows // 5)
        ]

    def make_tsv_line(row_factory):
        cells = ["" if value is None else str(value) for value in row_factory()]
        if rng.random() < 0.4:
            cells[rng.randrange(len(cells))] = rng.choice(MALFORMED_CELLS)
        malformed_rows = [
            cells[:-1],
            cells[:1],
            [*cells, ""],
            [*cells, "a", "b"],
            [";".join(cells)],
            [" ", ""],
            [],
        ]
        return "\t".join(rng.choice([cells] * 12 + malformed_rows))

    lines = []
    for feed, row_factory in zip(
        FEEDS, (make_user_update, make_transaction, make_voucher_event)
    ):
        for offset in (-2, 0, 1, 2, 5, 9):
            if (feed.label, offset) in {("promotions", 2), ("users", 9)}:
                continue
            for file_name in ("a.tsv", "_odd name/[b].tsv"):
                num_lines = (
                    0
                    if (feed.label, offset) in {("users", 1), ("promotions", 5)}
                    else num_rows // 30
                )
                file_lines = [
                    rng.choice(["id\tvalue", "", make_tsv_line(row_factory)]),
                    *(make_tsv_line(row_factory) for _ in range(num_lines)),
                ]
                batch_date = day("2021-11-01") + timedelta(offset)
                lines += [
                    (feed.label, batch_date, file_name, line_number, text)
                    for line_number, text in enumerate(file_lines, 1)
                ]
    rng.shuffle(lines)

    return {
        "user_updates": make_feed(make_user_update),
        "wallet_transactions": make_feed(make_transaction),
        "voucher_events": make_feed(make_voucher_event),
        "feed_lines": lines,
        "stored_demographic": [
            (
                key,
                choice_or_null(-1, 0, 15, 17, 18, 41, 42, 119, 120),
                choice_or_null(1, 2, 9),
                choice_or_null("man", "woman"),
                random_timestamp(),
            )
            for key in rng.sample([*user_ids, 900, 901], 40)
        ],
        "stored_activity": [
            (
                key,
                *(random_activity_date() for _ in range(4)),
                choice_or_null(1, 3, 9),
                choice_or_null(10, 12, 99),
                random_id_array(1, 2, 8),
                random_id_array(*range(10, 15)),
            )
            for key in rng.sample([*user_ids, 901, 902], 45)
        ],
        "stored_promotion": [
            (
                key,
                random_timestamp(),
                choice_or_null(1, 2, 9),
                random_user_id(),
                random_status(),
            )
            for key in rng.sample([*codes, "OLD"], 70)
        ],
        "erasure_requests": [
            (key, rng.choice(BATCH_DATES))
            for key in (7, 7, 8, 21, 901, -3, 12345, None)
        ],
    }
