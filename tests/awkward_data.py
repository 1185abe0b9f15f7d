"""Generate small random tables covering the edge cases their schemas allow. All values, valid or not, are synthetic."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import arrow_table

NOW = datetime(2024, 4, 15)
# Includes time zones with DST transitions at midnight, 30-minute or two-hour DST shifts, and a :45 UTC offset.
ZONES = [
    None,
    "UTC",
    "America/Havana",
    "America/Santiago",
    "Australia/Lord_Howe",
    "Antarctica/Troll",
    "Asia/Kathmandu",
]
STATIC_KEYS = ["north", "North", "south", "sé", ""]
TEXTS = [
    None,
    "",
    " ",
    'Escola; "A"',
    "a\tb",
    "x\r\ny",
    "x\ry",
    "x\ny",
    "c:\\",
    "\\N",
    "d'Ávila & <co>",
    "e\u0301",
    "#😀",
]
COUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -2.7,
    -1.0,
    -0.0,
    0.0,
    0.5,
    4.0,
    4.0,
    20.0,
    21.0,
    60.0,
    150.0,
    2000.0,
]
BODIES = [
    "",
    "null",
    "{}",
    "first line\r\nsecond line\r",
    '[{"marker_start":"a"}]',
    '{"metadata":{"row_count":7,"branch":"dev"},"marker_start":"a","error":{"cls_name":"E"}}',
    '{"metadata":{"row_count":"7","branch":1},"marker_start":"b","marker_end":"a","error":"E"}',
    '{"metadata":{"row_count":7.0},"marker_start":"","marker_end":3,"error":{"cls_name":5}}',
    ' {"metadata":[{"row_count":1}],"marker_end":"b","error":[{"cls_name":"E"}]} ',
    '{"metadata":{"row_count":7,"branch":"dev"},"marker_start":"a"',
    '{"metadata":{"row_count":7,"branch":"dev"},"marker_start":"a"} and more',
]
ASSET_EVENTS = (
    ["ASSET_MATERIALIZATION"] * 5
    + ["ASSET_MATERIALIZATION_PLANNED"] * 2
    + ["ASSET_OBSERVATION"] * 2
)
OTHER_EVENTS = [
    None,
    "ENGINE_EVENT",
    *[
        f"RUN_{name}"
        for name in (
            "ENQUEUED",
            "STARTING",
            "START",
            "SUCCESS",
            "FAILURE",
            "CANCELING",
            "CANCELED",
        )
    ],
    *[
        f"STEP_{name}"
        for name in (
            "START",
            "RESTARTED",
            "UP_FOR_RETRY",
            "SUCCESS",
            "FAILURE",
            "SKIPPED",
        )
    ],
]
RUN_STATUSES = ["QUEUED", "STARTED", "SUCCESS", "SUCCESS", "FAILURE", "CANCELED"]


class _EdgeCaseTableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = lambda *choices: self.random.choice(choices)
        self.assets = [self.asset(number) for number in range(56)]
        self.keys = {
            asset["asset_key"]: self.likely_keys(asset) for asset in self.assets
        }
        self.deps = list(self.edges())
        self.events = [self.event(3 * number - 20) for number in range(2500)]

    def moment(self) -> datetime:
        midnight = NOW - timedelta(self.random.randrange(1, 46))
        return midnight + self.pick(
            timedelta(0),
            timedelta(hours=2.5),
            timedelta(seconds=86_400 * self.random.random()),
        )

    def run_id(self) -> str:
        return self.pick("run-0", *[f"run-{self.random.randrange(90)}"] * 2)

    def some(self, factory) -> list | None:
        return self.pick(
            None,
            [],
            *[[self.pick(None, factory(), factory(), factory()) for _ in range(4)]] * 3,
        )

    def asset(self, number: int) -> dict:
        # The first assets are unpartitioned and furthest upstream in the lineage, so that they can be stale.
        partition_type = (
            "plain"
            if number < 16
            else "static" if number < 22 else "time" if number < 36 else "any"
        )
        grains = ["hourly", "daily", "daily", "weekly", "monthly"]
        grain = {"time": self.pick(*grains), "any": self.pick(None, *grains)}.get(
            partition_type
        )
        lookback_days = {
            "hourly": [1, 2, 9, 16],
            "daily": [3, 10, 40],
            "weekly": [20, 60],
            "monthly": [100, 230],
        }
        start = (
            NOW - timedelta(self.pick(-2, *lookback_days.get(grain, [1]) * 3))
        ).date()
        return {
            "asset_key": self.pick("core/", "finance/a/", "finance_eu/", "é/", "")
            + f"asset{number}",
            "group_name": self.pick(None, "reports", "Reports", "raw"),
            "job_name": self.pick(None, "job-a", "job-b"),
            "op_name": self.pick(None, f"op-{number // 3}"),
            "code_version": self.pick(None, "", "v1", "v1", "v2"),
            "is_source": self.random.random() < 0.2,
            "is_observable": self.random.random() < 0.7,
            "grain": grain,
            "start_date": None if self.random.random() < 0.05 else start,
            "minute_offset": self.pick(None, 0, 15, 45),
            "hour_offset": self.pick(None, 0, 1, 2, 23),
            "day_offset": (
                self.pick(None, 10, 29, 30, 31)
                if grain == "monthly"
                else self.pick(None, 0, 3, 6)
            ),
            "end_offset": self.pick(None, 0, 0, -2, 1, 3),
            "tz_name": self.pick(self.pick(*ZONES), *[ZONES[number // 9]] * 2),
            "static_keys": {
                "static": self.static_keys(),
                "any": self.pick(None, self.static_keys()),
            }.get(partition_type),
            "max_lag_minutes": self.pick(None, math.nan, 0.0, 90.5, 3000.0),
            "due_hour": self.pick(None, 0, 2, 23),
            "wipe_timestamp": self.pick(None, None, None, self.moment()),
        }

    def static_keys(self) -> list[str]:
        return self.random.choices(STATIC_KEYS, k=self.pick(0, 2, 3, 4, 5))

    def likely_keys(self, asset: dict) -> list:
        """Return candidate partition keys near the asset's start date, most of which are valid."""
        days = [
            (asset["start_date"] or date(2024, 4, 1)) + timedelta(offset)
            for offset in range(200)
        ]
        time_keys = {
            "hourly": [
                f"{days[0]}-{hour:02}:{asset['minute_offset'] or 0:02}"
                for hour in range(24)
            ],
            "daily": [str(day) for day in days],
            "weekly": [
                str(day)
                for day in days
                if day.isoweekday() % 7 == (asset["day_offset"] or 0)
            ],
            "monthly": [
                str(day) for day in days if day.day == (asset["day_offset"] or 1)
            ],
        }.get(asset["grain"], [None])[:9]
        key_parts = [
            (time_key, static_key)
            for time_key in time_keys
            for static_key in asset["static_keys"] or [None]
        ]
        return [
            None,
            "a|b|c",
            *[
                "|".join(part for part in pair if part is not None)
                for pair in key_parts
            ],
        ]

    def edges(self):
        asset_keys = list(self.keys)
        for i, child in enumerate(asset_keys):
            parents = {
                self.pick("undeclared", *asset_keys[max(i - 9, 0) : i])
                for _ in range(self.pick(0, 2, 3))
            }
            for parent in sorted(parents):
                yield {
                    "child": child,
                    "parent": parent,
                    "mapping_kind": self.pick(
                        *[None] * 7, "all", "last", "specific", "identity", "other"
                    ),
                    "start_shift": self.pick(None, None, 0, -1, -3, 2),
                    "end_shift": self.pick(None, None, 0, 0, -1, 2),
                    "parent_keys": self.some(
                        lambda: self.pick(*self.keys.get(parent, [None]))
                    ),
                    "key_pairs": self.some(
                        lambda: (self.pick(None, *STATIC_KEYS), self.pick(*STATIC_KEYS))
                    ),
                }
            if self.assets[i]["grain"] and self.random.random() < 0.3:
                yield {
                    "child": child,
                    "parent": child,
                    "start_shift": self.pick(-1, -2),
                    "end_shift": -1,
                }

    def event(self, event_id: int) -> dict:
        asset_key = self.pick(None, "undeclared", *self.keys)
        return {
            "id": event_id,
            "run_id": self.run_id(),
            "event_type": self.pick(
                *self.pick(ASSET_EVENTS, ASSET_EVENTS, OTHER_EVENTS)
            ),
            "ts": self.moment(),
            "step_key": self.pick(None, "", "load", "load", "train"),
            "asset_key": asset_key,
            "partition_key": self.pick(*self.keys.get(asset_key, [None, "x"])),
            "body": self.pick(*BODIES),
        }

    def event_tags(self):
        versions = [None, "UNKNOWN", "INITIAL", *["d1"] * 12]
        for event in self.events:
            parents = [
                dep["parent"] for dep in self.deps if dep["child"] == event["asset_key"]
            ]
            pointers = [
                None,
                "NULL",
                "-4",
                "9" * 25,
                str(event["id"] - 300),
                f"{event['id']}\n",
            ]
            values_by_tag = {
                "sys/data_version": versions,
                "sys/code_version": [None, "v1", "v1"],
                "tier": TEXTS,
            }
            values_by_tag |= {
                f"sys/input_data_version/{parent}": versions for parent in parents
            }
            values_by_tag |= {
                f"sys/input_event_pointer/{parent}": pointers for parent in parents
            }
            for key, values in values_by_tag.items():
                for _ in range(self.pick(0, 1, 1, 1, 2)):
                    yield {
                        "event_id": event["id"],
                        "asset_key": "a",
                        "tag_key": key,
                        "tag_value": self.pick(*values),
                    }

    def run(self, number: int) -> dict:
        return {
            "run_id": f"run-{number}",
            "job_name": self.pick("job-a", "job-b", "it's"),
            "status": self.pick(*RUN_STATUSES),
            "partition_key": self.pick(*self.pick(*self.keys.values())),
            "create_timestamp": self.moment(),
            "update_timestamp": self.moment(),
            "start_time": self.pick(
                None, math.nan, 0.0, *[1.71e9 + 600 * self.random.randrange(40)] * 6
            ),
            "end_time": self.pick(
                None,
                math.nan,
                0.0,
                *[1.71e9 + 600 * self.random.randrange(40) + 0.5] * 6,
            ),
        }

    def run_tag(self) -> dict:
        values_by_tag = {
            "team": ["data", "platform", "Data", None],
            "env": ["prod", "prod", "prod ", ""],
            "sys/backfill": ["b0", "b1", None],
            "sys/root_run_id": [self.run_id(), None],
        }
        key = self.pick(*values_by_tag)
        return {
            "run_id": self.run_id(),
            "tag_key": key,
            "tag_value": self.pick(*values_by_tag[key]),
        }

    def backfill_range(self) -> dict:
        asset_key = self.pick("undeclared", *list(self.keys)[14:])
        first, last = self.random.choices(self.keys.get(asset_key, ["x"]), k=2)
        return {
            "backfill_id": self.pick("b0", "b1"),
            "asset_key": asset_key,
            "first_key": first,
            "last_key": last,
        }

    def tick(self) -> dict:
        def make_run_request() -> tuple:
            return (
                self.pick(None, "", "k", "K", "j"),
                self.pick(None, "job-a"),
                self.some(lambda: ("t", self.pick(*TEXTS))),
            )

        def make_partition_request() -> tuple:
            return (
                self.pick(None, "p", "q"),
                self.pick("ADD", "ADD", "DELETE", "add", None),
                self.pick(*TEXTS),
            )

        return {
            "instigator": self.pick("busy", "busy", "Busy", "calm"),
            "tick_type": self.pick("SENSOR", "SCHEDULE"),
            "status": self.pick("SUCCESS", "SUCCESS", "FAILURE", "SKIPPED"),
            "ts": self.moment(),
            "asset_key": self.pick(None, "undeclared", *list(self.keys)[::6]),
            "cursor_id": self.pick(None, *[self.pick(*self.events)["id"]] * 4),
            "error_info": self.pick(
                None, (None, None, None), ("E", "broke", self.some(lambda: "frame"))
            ),
            "run_requests": self.some(make_run_request),
            "partition_requests": self.some(make_partition_request),
        }

    def school(self) -> dict:
        count_columns = (
            "fundamental_qtd",
            "infantil_qtd",
            "professores_qtd",
            "auxiliares_qtd",
        )
        return {
            "escola_id": self.pick(None, *range(60)),
            "ano": self.pick(None, 2020, 2021, 2022, 2023, 2025),
            "nome": self.pick(*TEXTS, "\x01_x0041_"),
            "municipio": self.pick(
                None,
                "",
                "São José",
                "../up",
                "a+b %20",
                "n" * 300,
                f"town {self.random.randrange(40)}",
            ),
            "bairro_zona": self.pick(
                None, "", "NORTE", "Norte", "SUL", "SUL ", "RURAL", "a/b=c"
            ),
            "modalidade_fund": self.pick(None, True, False),
            "modalidade_inf": self.pick(None, True, True, False),
            "atualizado_em": self.pick(
                None, datetime(2021, 3, 14, 2, 30), datetime(2023, 1, 1), self.moment()
            ),
            **{name: self.pick(*COUNTS) for name in count_columns},
        }

    def reading(self) -> dict:
        valid_timestamp = (
            f"{self.moment() + timedelta(self.pick(-3, 0, 3)):%Y-%m-%d %H:%M}"
        )
        return {
            "station": self.pick(
                None, "", "HUB", "HUB", "hub", " É\n", "a long station name"
            ),
            "valid_at": self.pick(
                None,
                "",
                "2024-02-30 10:00",
                "2024-03-05 24:00",
                f"{valid_timestamp}\n",
                *[valid_timestamp] * 12,
            ),
            "tmpf": self.pick(
                None,
                "",
                "NaN",
                " 64.0",
                "1e2",
                "71.0\n",
                "71.0",
                "71.00",
                "-0",
                "9",
                "-99.9",
                "33.25",
            ),
        }


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write a Parquet file of edge-case rows for every table that has a declared schema."""
    generator = _EdgeCaseTableGenerator(seed)

    def add_ids(rows) -> list[dict]:
        return [{"id": 2 * i, **row} for i, row in enumerate(rows)]

    pct_changes = [None, "n/a", "+1.20%", "−0.35%", "2%%", "1,5%", "3"]
    tables = {
        "asset_nodes": generator.assets,
        "asset_deps": generator.deps,
        "event_logs": generator.events,
        "asset_event_tags": add_ids(generator.event_tags()),
        "runs": add_ids(map(generator.run, range(80))),
        "run_tags": add_ids(generator.run_tag() for _ in range(900)),
        "backfill_targets": [generator.backfill_range() for _ in range(200)],
        "job_ticks": add_ids(generator.tick() for _ in range(300)),
        "schools": [{}, {}, *[generator.school() for _ in range(500)]],
        "temperatures": [{}, *[generator.reading() for _ in range(900)]],
        "stations": [
            (name, generator.pick(*TEXTS), "TX", "007")
            for name in (None, "", "HUB", "HUB", " É\n")
        ],
        "populations": [
            (
                "c",
                generator.pick(*TEXTS),
                None,
                generator.pick(None, 5),
                None,
                generator.pick(*pct_changes),
            )
            for _ in range(40)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")
