"""Small input tables covering edge cases. All names, lines and corrupted values are synthetic.

Timestamps are sampled from coarse grids with one microsecond of jitter, so rows fall exactly on, just before
and just after rule boundaries. The logs are skewed: one user accounts for a third of each.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import utc

Rows = list[dict]

CATEGORIES = [
    "swim",
    "Swim",
    " swim",
    "théâtre",
    "STEM",
    "unknown",
    "入門",
    "",
    'a,"b"',
]
SOURCES = ["registration", "Registration", "drop in/é", "", "007"]
BATCHES = [
    "20251117-030000",
    "20251124-030000",
    "20251201-030000",
    "20251208 é/x",
    "20251215-030000",
    "Z",
    "a",
]
NAMES = ['say "hi", ok', " padded ", "two\nlines", "back\\slash", "入門", "x" * 3000]
ITEMS = [-5, 0, 2**62, *range(100, 190)]
USERS = [-1, 0, 2**63 - 1, 2**53 + 1, *range(3_000_000_000, 3_000_000_150)]
HOT_USER = 7
PILOT_USERS = [HOT_USER, *USERS[:14]]
NOW = utc("2026-01-01")
LATEST_VALID_TS = 1_767_312_000


class RandomDataGenerator(random.Random):
    def maybe(self, value: object, null_probability: float = 0.15) -> object:
        return None if self.random() < null_probability else value

    def user(self, other_users: list) -> int:
        return HOT_USER if self.random() < 1 / 3 else self.choice(other_users)

    def moment(self, start: str, step: timedelta, n_steps: int) -> datetime:
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))
        return utc(start) + self.randrange(n_steps) * step + jitter

    def with_copies(self, rows: Rows) -> Rows:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(with_duplicates, len(with_duplicates))


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    rng = RandomDataGenerator(seed)
    return {
        "programs": [{"item_id": item, **_generate_program(rng)} for item in ITEMS],
        "program_changes": rng.with_copies(_generate_program_changes(rng)),
        "interactions": _generate_interactions(rng),
        "interaction_lines": _generate_interaction_lines(rng),
        "catalogue_lines": _generate_catalogue_lines(rng),
        "user_profiles": _generate_user_profiles(rng),
        "suppressions": rng.with_copies(_generate_suppressions(rng)),
        "served_slates": _generate_served_slates(rng),
        "slate_feedback": rng.with_copies(_generate_slate_feedback(rng)),
        "slate_requests": rng.with_copies(_generate_slate_requests(rng)),
        "model_versions": _generate_model_versions(rng),
        "editorial_picks": rng.with_copies(_generate_editorial_picks(rng)),
        "interleaving_lists": rng.with_copies(_generate_interleaving_lists(rng)),
        "interleaving_feedback": rng.with_copies(_generate_interleaving_feedback(rng)),
    }


def _generate_program(rng: RandomDataGenerator) -> dict:
    dates = [
        None,
        None,
        date(2025, 11, 17),
        date(2025, 11, 30),
        date(2025, 12, 1),
        date(2026, 1, 1),
    ]
    return {
        "item_name": rng.choice(NAMES),
        "category": rng.choice(CATEGORIES),
        "venue": rng.maybe(rng.choice(["hall", "pool", "swim", "Hall"])),
        "age_band": rng.maybe(rng.choice(["adult", "child"])),
        "fee_cents": rng.maybe(rng.choice([0, -1, 500, 2**31 - 1])),
        "season": rng.maybe("winter"),
        "valid_from": rng.choice(dates),
        "valid_to": rng.choice([*dates, None, None]),
        "banned": rng.choice([None, False, False, False, True]),
    }


def _generate_program_changes(rng: RandomDataGenerator) -> Rows:
    return [
        {
            "change_id": change_id,
            "item_id": rng.choice([100, 100, 100, 999, *ITEMS[:30]]),
            "changed_at": rng.moment("2025-11-10", timedelta(days=7), 6),
            "is_removal": rng.random() < 0.25,
            **_generate_program(rng),
            "category": rng.maybe(rng.choice(CATEGORIES)),
        }
        for change_id in rng.sample(range(-50, 500), 120)
    ]


def _generate_interactions(rng: RandomDataGenerator) -> Rows:
    edge_cases = [
        *(
            {"rating": value}
            for value in (
                None,
                0.0,
                0.99,
                5.01,
                float("nan"),
                float("inf"),
                float("-inf"),
            )
        ),
        *(
            {"event_ts": value}
            for value in (None, 0, -1, LATEST_VALID_TS + 1, 2**63 - 1, -(2**63))
        ),
        *(
            {"event_ts": value}
            for value in (1, 1_751_673_599, 1_751_673_600, LATEST_VALID_TS)
        ),
        {"user_id": None},
        {"item_id": None},
        {"item_id": 999},
        {"user_id": None, "item_id": None, "rating": None, "event_ts": None},
        {"user_id": 12345, "item_id": None},
    ]
    events = []
    for i in range(2400):
        user = USERS[i + 110] if i < 30 else rng.user(USERS[:120])
        item_pool = (
            ITEMS[user % 5 : 85 : 5]
            if user != HOT_USER and rng.random() < 0.85
            else ITEMS[:85]
        )
        event_time = rng.moment("2025-11-03", timedelta(hours=12), 118) + timedelta(
            seconds=rng.choice([0, 0, 977])
        )
        rating = rng.choice([1.0, 2.0, 3.0, 4.0, 4.2, 4.7, 5.0])
        events.append(
            {
                "user_id": user,
                "item_id": rng.choice(item_pool),
                "rating": rating,
                "event_ts": int(event_time.timestamp()),
            }
        )
    events += [{**rng.choice(events), **overrides} for overrides in edge_cases * 2]
    events += [
        {**event, "rating": rating} for event in events[:40] for rating in (4.2, 4.7)
    ]
    events += events[-120:] + [events[50]] * 200
    return [
        {
            **event,
            "source_system": rng.choice(SOURCES),
            "landed_at": rng.moment("2025-11-19", timedelta(days=6), 8),
        }
        for event in rng.with_copies(events)
    ]


def _generate_interaction_lines(rng: RandomDataGenerator) -> Rows:
    edge_case_lines = [
        *[
            "",
            "   ",
            "\t",
            "junk",
            "1\t2",
            "1\t2\t3\t4\t",
            '"1\t2"\t3\t4',
            "é\t2\t3\t4",
            "1\t2\t3\t4\r\n5\t6\t1\t8\r9",
        ],
        *[
            " 1 \t 2\t 2.0 \t9 ",
            "1\t2\t2\t9",
            "-0\t002\t4.\t+5",
            "1\t2\t.5\t1e3",
            "1\t2\tNaN\t5\x85",
            "1\t2\t3\t\xa05",
        ],
        f"{'9' * 18}\t{'9' * 19}\t4.{'7' * 30}\t-7",
    ]
    valid_lines = [
        f"{rng.randrange(80)}\t{rng.randrange(1, 41)}\t{rng.randint(1, 5)}\t{rng.randrange(1704067200, 1735689600)}"
        for _ in range(1500)
    ]
    file_names = ["export_0.tsv", "_hidden", "001", "a b+c%41/é.gz", "", 'q,"uo"te']
    return [
        {"line_id": line_id, "file_name": rng.choice(file_names), "raw_line": line}
        for line_id, line in enumerate(
            [
                "\xef\xbb\xbf1\t2\t3\t4",
                *edge_case_lines,
                *valid_lines,
                *valid_lines[:20],
            ]
        )
    ]


def _generate_catalogue_lines(rng: RandomDataGenerator) -> Rows:
    titles = [
        "",
        " Café ",
        'The "Big" Night',
        '"a|b ""c"""',
        '"open|',
        '"a"b',
        '""',
        '"',
        "c:\\",
        "#1",
    ]
    titles.append('"' + "x" * 9000 + '"')
    flags = ["0"] * 12 + ["1", "1", " 1", "2", '"1"', ""]
    lines = []
    for item in [*range(1, 41), *range(1, 10), "007", '"8"', " 9", "-3", "x", "9" * 19]:
        n_flags = rng.choice([0, 3, 19, 19, 25])
        lines.append(
            "|".join(
                [
                    str(item),
                    rng.choice(titles),
                    "",
                    "",
                    "link",
                    *rng.choices(flags, k=n_flags),
                ]
            )
        )
    lines += ["", "41", "42|first\r\n42|second\n43|third"]
    return rng.sample(
        [{"line_id": line_id, "raw_line": line} for line_id, line in enumerate(lines)],
        len(lines),
    )


def _generate_user_profiles(rng: RandomDataGenerator) -> Rows:
    categories = [
        None,
        "SWIM ",
        "swim",
        "THÉÂTRE",
        "theatre",
        "stem",
        "\tstem",
        "knitting",
        " ",
    ]
    return [
        {
            "user_id": user,
            "district": rng.maybe(rng.choice(["north", "North", "unknown"])),
            "age_band": rng.maybe(rng.choice(["adult", "child"])),
            "stated_categories": rng.maybe(rng.choices(categories, k=rng.randrange(4))),
            "pilot_arm": (
                rng.choice(["control", "treatment"] * 3 + ["Control"])
                if user in PILOT_USERS
                else None
            ),
        }
        for user in [*PILOT_USERS, *USERS[30:], *range(500, 530)]
    ]


def _generate_suppressions(rng: RandomDataGenerator) -> Rows:
    def sample_timestamp() -> datetime:
        return rng.choice([NOW, rng.moment("2025-11-13", timedelta(days=6), 12)])

    users = [HOT_USER] * 2 + PILOT_USERS + USERS[::7] + [404]
    return [
        {
            "user_id": rng.choice(users),
            "starts_at": sample_timestamp(),
            "ends_at": rng.maybe(sample_timestamp()),
        }
        for _ in range(50)
    ]


def _generate_served_slates(rng: RandomDataGenerator) -> Rows:
    rows, slates = [], {}
    for batch_index, batch_id in enumerate(BATCHES):
        for user in PILOT_USERS[: -2 if batch_index == 2 else None]:
            if user not in slates or rng.random() < 0.4:
                slates[user] = rng.sample(ITEMS, rng.choice([1, 8, 20, 20, 25]))
            items = slates[user] + (
                [999]
                if batch_index == 1
                else slates[user][:2] if batch_index == 4 else []
            )
            start = f"{date(2025, 11, 19) + timedelta(days=6 * batch_index - 2 * (batch_index % 3 == 0))}"
            rows += [
                {
                    "batch_id": batch_id,
                    "user_id": user,
                    "slate_rank": 2 * position - 1,
                    "item_id": item,
                    "score": rng.choice([0.5, 0.25, -3.0, float("nan"), float("inf")]),
                    "category": rng.choice(CATEGORIES[:4]),
                    "model_path": (
                        rng.choice(["v0", "models/"])
                        if batch_index == 5
                        else f"a/b/v{batch_index}"
                    ),
                    "generated_at": rng.moment(start, timedelta(days=1), 2),
                }
                for position, item in enumerate(items)
            ]
    return rows + [row for row in rows if row["batch_id"] == BATCHES[4]][:3] * 200


def _generate_slate_feedback(rng: RandomDataGenerator) -> Rows:
    delays = [
        timedelta(0),
        timedelta(hours=5),
        timedelta(days=1),
        timedelta(1, 0, 1),
        timedelta(0, 0, -1),
    ]
    rows = []
    for event_id in rng.sample(range(5000), 1500):
        occurred_at = rng.moment(
            "2025-12-01T20:00", timedelta(minutes=30), rng.choice([10, 100])
        )
        rows.append(
            {
                "event_id": event_id,
                "user_id": rng.maybe(rng.user([404, *PILOT_USERS[:-2]]), 0.05),
                "item_id": rng.choice(ITEMS[: rng.choice([1, 20])]),
                "batch_id": rng.choice(BATCHES[2:5]),
                "slate_rank": rng.maybe(
                    rng.choice([1, 1, 2, 3, 0, rng.randrange(200)])
                ),
                "event_kind": rng.choice(
                    ["impression"] * 5 + ["click", "click", "registration", "Click"]
                ),
                "occurred_at": occurred_at,
                "received_at": occurred_at + rng.choice(delays[:3] * 3 + delays),
            }
        )
    return rows


def _generate_slate_requests(rng: RandomDataGenerator) -> Rows:
    return [
        {
            "request_id": request_id,
            "user_id": rng.maybe(rng.user([404, *PILOT_USERS, *USERS[105:140]]), 0.05),
            "k": rng.choice([None, None, 1, 5, 50, 0, 51, -2]),
            "requested_at": rng.moment(
                "1969-12-01" if request_id < 5 else "2025-11-15", timedelta(days=1), 48
            ),
            "latency_ms": rng.maybe(rng.choice([3, 40, 2**31 - 1]), 0.4),
            "server_error": rng.random() < 0.2,
        }
        for request_id in range(400)
    ]


def _generate_model_versions(rng: RandomDataGenerator) -> Rows:
    rows = []
    for entry_no in rng.sample(range(200), 60):
        ndcg = rng.choice(
            [None, float("nan"), 0.01, 0.05, 0.05, 0.06, 0.07, 0.07, 0.08]
        )
        rows.append(
            {
                "entry_no": entry_no,
                "model_version": f"v{rng.randrange(45)}",
                "created_at": rng.moment("2025-01-01", timedelta(days=1), 300),
                "env": rng.choice(["prod", "prod", "Prod", "dev"]),
                "git_sha": f"{entry_no:07x}",
                "data_fingerprint": f"{entry_no:016x}",
                "approval": rng.choice(
                    ["approved"] * 4 + ["Approved", "pending", None]
                ),
                "model_config": rng.maybe({"n_factors": rng.maybe(64)}),
                "metrics": rng.maybe({"k": 10, "ndcg_at_k": ndcg}),
            }
        )
    return [
        *rows,
        {**rows[0], "entry_no": 300, "model_version": "v3", "approval": "approved"},
    ]


def _generate_editorial_picks(rng: RandomDataGenerator) -> Rows:
    periods = [
        {name: row[name] for name in ("starts_at", "ends_at")}
        for row in _generate_suppressions(rng)
    ]
    return [
        {
            "item_id": rng.choice([999, *ITEMS[60:]]),
            "pick_rank": rng.randint(-1, 5),
            **period,
        }
        for period in periods
    ]


def _generate_interleaving_lists(rng: RandomDataGenerator) -> Rows:
    teams_by_trial = {
        "even": ["incumbent", "challenger"],
        "Even": ["incumbent"],
        "": ["challenger"],
        "unclicked": [],
    }
    return [
        {
            "trial_id": trial,
            "user_id": user,
            "slate_rank": rank,
            "item_id": rng.choice(ITEMS[:8]),
            "team": rng.choice([*teams * 4, "Incumbent", None]),
            "served_at": rng.moment("2025-12-01", timedelta(hours=1), 2),
        }
        for trial, teams in teams_by_trial.items()
        for user in PILOT_USERS
        for rank in range(rng.randint(1, 9))
    ]


def _generate_interleaving_feedback(rng: RandomDataGenerator) -> Rows:
    return [
        {
            "event_id": event_id,
            "user_id": rng.maybe(rng.user([404, *PILOT_USERS]), 0.05),
            "item_id": rng.choice(ITEMS[:9]),
            "trial_id": rng.choice(["even", "Even", "", "unknown"]),
            "event_kind": rng.choice(["click"] * 4 + ["registration", "Click"]),
            "occurred_at": rng.moment("2025-12-01", timedelta(hours=1), 3),
        }
        for event_id in range(1200)
    ]
