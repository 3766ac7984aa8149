"""Generate small, randomized input tables with a high density of edge cases.

All names, counts and corrupted responses are synthetic. Timestamps fall on coarse intervals and
values come from short lists, so ties, duplicates and gaps of exactly one hour are frequent.
"""

import json
import random
from datetime import timedelta

from tallywatch import schemas
from tests.helpers import TODAY, utc_timestamp, make_home_line

SHEET_IDS = (-3, 1, 2, 3, 4, 5, 6)
NAMES = [
    "Velmorath",
    "velmorath ",
    "Avia",
    "AVIA*",
    "North Avia",
    "Bréland",
    "Bre\u0301land",
    'Quote "Q", Isle\'s',
    "ΘΕΡΜΟΣ",
    "Ａvia",
    "\U0001d49cvia",
    "1 2 3",
    "0",
    " ",
    "\u00a0",
    "Two\nlines",
    "Long " * 50,
]
CELLS = [
    "0",
    "1",
    "2",
    "3",
    "+5",
    "8",
    "+1,234",
    "5+",
    "2,5",
    "-2",
    "0.5",
    ".4",
    "7.",
    " 9\t",
    "",
]
ODD_CELLS = [
    None,
    "\u00a0",
    "n/a",
    "8d",
    "1 2",
    "4.5E+09",
    "2e19",
    "1e40",
    "٣",
    "0.0000005",
    "3\n",
]
VALUES = [None, 0, -2, 0.5, 1, 1, 2, 3, 5, 5, 8, 1234, 20_000_000_000_000_000_000]
BAD_LABELS = [
    "",
    None,
    "soon",
    "2/30/2024",
    "17/3/2024",
    " 3/17/2024",
    "2024-3-17",
    "Mar 17",
]
BAD_BODIES = [
    None,
    "",
    " ",
    "null",
    "<html>busy</html>",
    '{"values": [["a"], ["b"',
    '{"values": [["a"]]} trailing',
    '[{"values": [["a"]]}]',
    '{"error": {"code": 429}}',
    '{"error": {"code": "429"}, "values": null}',
    '{"error": "quota"}',
    "{}",
    '{"values": []}',
]


def generate_messy_tables(seed: int) -> dict:
    """Generate rows for every input table, guaranteeing only schema and key constraints."""
    rng = random.Random(seed)
    daily_grid = _generate_grid_rows(rng, _generate_daily_cells)
    home_grid = _generate_grid_rows(rng, _generate_home_cells)
    ledger = _add_ids_and_timestamps(
        rng, [_random_fact_row(rng, rng.choice([1, 3])) for _ in range(500)]
    )
    ledger += [
        (10_000 + n, utc_timestamp("09:00"), 2, TODAY, name, n)
        for n, name in enumerate(NAMES)
    ]
    distinct_home_rows = dict.fromkeys(_random_metrics_row(rng) for _ in range(300))
    return {
        schemas.SHEETS: [
            (
                1,
                "One",
                "true",
                "True",
                "#News #Extra today",
                "#Extra " * 30,
                "#Extra",
                "a.jpg",
            ),
            (2, None, "true ", "true", None, 'Say "bye" \U0001f4ca', "", None),
            (3, "Three", None, None, "", None, None, "c.jpg"),
        ],
        schemas.COUNTRY_ALIASES: [
            ("velmorath", "VM", "Velmorath"),
            ("avia", "AV", "Avia"),
            ("northavia", "NA", "North Avia"),
            ("bréland", "BZ", "Bréland"),
        ],
        schemas.DAILY_GRID: daily_grid,
        schemas.HOME_GRID: home_grid,
        schemas.FREE_FORM_GRID: daily_grid,
        schemas.PAYLOADS: _generate_payloads(rng),
        schemas.FETCH_LOG: _add_duplicates(
            rng, [_random_fetch_row(rng, n) for n in range(400)]
        ),
        schemas.SEND_LOG: _add_duplicates(
            rng, [_random_send_attempt(rng, n, ledger) for n in range(500)]
        ),
        schemas.DAILY_SNAPSHOT: _add_poll_timestamps(
            rng, [_random_fact_row(rng, rng.choice([1, 17])) for _ in range(900)]
        ),
        schemas.HOME_SNAPSHOT: _add_poll_timestamps(
            rng, [_random_metrics_row(rng) for _ in range(40)]
        ),
        schemas.DAILY_HISTORY: _add_ids_and_timestamps(
            rng, [_random_fact_row(rng, 2) for _ in range(900)]
        ),
        schemas.HOME_HISTORY: _add_ids_and_timestamps(rng, distinct_home_rows),
        schemas.LEDGER: ledger,
    }


def _random_timestamp(rng, min_day_offset=0):
    start = utc_timestamp(
        rng.choice(["09:00", "22:00"]),
        TODAY + timedelta(days=rng.randint(min_day_offset, 1)),
    )
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))
    return start + timedelta(minutes=20 * rng.randrange(9)) + jitter


def _random_name(rng):
    return rng.choice(NAMES[: rng.choice([3, 3, len(NAMES)])])


def _random_cell(rng):
    return rng.choice(ODD_CELLS if rng.random() < 0.15 else CELLS)


def _add_duplicates(rng, rows):
    rows = [*rows, *rng.sample(rows, len(rows) // 8)]
    return rng.sample(rows, len(rows))


def _generate_daily_cells(rng, poll_ts, before):
    days = [
        poll_ts.date() + timedelta(days=n)
        for n in rng.choice([[-1, 0, 1]] * 6 + [[0, 0, -1]])
    ]
    formats = ["{0:%Y-%m-%d}", "{0.month}/{0.day}/{0:%Y}", "{0:%m/%d/%y}"]
    labels = [rng.choice(formats).format(day) for day in days]
    if rng.random() < 0.1:
        labels[rng.randrange(3)] = rng.choice(BAD_LABELS)

    def generate_row():
        cells = [
            "",
            rng.choice([_random_name(rng)] * 9 + ["", None]),
            *[_random_cell(rng) for _ in range(4)],
        ]
        return cells[: rng.choice([5] * 30 + [0, 2, 3, 4])]

    data_rows = [row if rng.random() < 0.7 else generate_row() for row in before[4:]]
    if not data_rows or rng.random() < 0.15:
        data_rows = [generate_row() for _ in range(rng.choice([0, 5, 8, 30]))]
    title = ["title"] * rng.choice([1] * 30 + [6])
    cells = [title, [], [], ["", "Territory", *labels], *data_rows]
    return rng.choice([cells] * 30 + [cells[:3], [[], [], [], []]])


def _generate_home_cells(rng, _poll_ts, before):
    def generate_row():
        metrics = [
            rng.choice(["1", "+1", _random_cell(rng)])
            for _ in range(rng.choice([0, 1, 6, 6, 6]))
        ]
        return make_home_line(
            rng.choice([_random_name(rng)] * 9 + ["", None]), *metrics
        )

    data_rows = [
        row if rng.random() < 0.8 else generate_row() for row in before[3:]
    ] or [generate_row() for _ in NAMES]
    return [["title"], [], [], *rng.choice([data_rows] * 10 + [data_rows[::-1], []])]


def _generate_polls(rng, generate_cells):
    for sheet_id in SHEET_IDS[1:]:
        cells = []
        for poll_ts in sorted(
            {_random_timestamp(rng) for _ in range(rng.choice([3, 25, 40]))}
        ):
            if not cells or rng.random() < 0.8:
                cells = generate_cells(rng, poll_ts, cells)
            yield sheet_id, poll_ts, cells


def _generate_grid_rows(rng, generate_cells):
    grid = []
    for sheet_id, poll_ts, cells in _generate_polls(rng, generate_cells):
        landed_ts = poll_ts + timedelta(minutes=rng.choice([0, 0, 0, 20, 40, 2_000]))
        for row_idx, row in enumerate(cells):
            grid.append(
                (sheet_id, poll_ts, row_idx, row or rng.choice([[], None]), landed_ts)
            )
    return _add_duplicates(rng, grid)


def _generate_payloads(rng):
    payloads = []
    for tab, generate_cells in (
        ("daily", _generate_daily_cells),
        ("home", _generate_home_cells),
        ("a/b =c", _generate_home_cells),
    ):
        for sheet_id, poll_ts, cells in _generate_polls(rng, generate_cells):
            json_options = {
                "indent": rng.choice([None, 1]),
                "ensure_ascii": rng.random() < 0.5,
            }
            body = json.dumps({"range": "A1:Z9", "values": cells}, **json_options)
            body = rng.choice([body] * 3 + [rng.choice(BAD_BODIES)])
            payloads.append((sheet_id, tab, poll_ts, body))
    return _add_duplicates(rng, payloads)


def _random_fact_row(rng, lookback_days):
    day = TODAY - timedelta(days=rng.randint(-1, lookback_days))
    return rng.choice(SHEET_IDS[:5]), day, _random_name(rng), rng.choice(VALUES)


def _random_metrics_row(rng):
    return (
        rng.choice(SHEET_IDS[:5]),
        _random_name(rng),
        *[rng.choice(VALUES[1:]) for _ in range(6)],
    )


def _add_ids_and_timestamps(rng, rows):
    ids = rng.sample(range(-2_000, 2_000), len(rows))
    return [
        (row_id, _random_timestamp(rng, -1), *row) for row_id, row in zip(ids, rows)
    ]


def _add_poll_timestamps(rng, rows):
    timestamps = [
        utc_timestamp("09:40"),
        utc_timestamp("10:00"),
        utc_timestamp("10:00"),
        utc_timestamp("23:00", TODAY - timedelta(days=1)),
    ]
    return [
        (sheet_id, rng.choice(timestamps), *row)
        for sheet_id, *row in rows
        if sheet_id != 4
    ]


def _random_fetch_row(rng, fetch_id):
    failures = [("OK", 200), ("timeout", None), ("error", 429)]
    outcome, status = rng.choice([("ok", 200)] * 3 + failures)
    tab = rng.choice(["daily", "home"])
    sheet_id = rng.choice([1, 2])
    poll_ts = _random_timestamp(rng)
    duration_ms = rng.choice([None, 80, 95])
    return fetch_id, sheet_id, tab, poll_ts, outcome, status, duration_ms


def _random_send_attempt(rng, send_id, ledger):
    post_id, posted_ts, *_ = rng.choice(ledger)
    delay = timedelta(microseconds=rng.choice([-1, 0, 1_999, 600_000_000, 600_000_001]))
    channel = rng.choice(["chat", "social", "Chat"])
    outcome = rng.choice(["sent", "sent", "failed"])
    return (
        send_id,
        rng.choice([post_id] * 9 + [99_999]),
        channel,
        posted_ts + delay,
        outcome,
        None,
    )
