"""A small archive drawn from tiny sets of values, so that ties, nulls and repeats are common.

All of it is made up for the tests, the deliberately corrupted lines included.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from runlens.functions.times import EPOCH, to_epoch_ms
from runlens.model import RAW_EVENT_SCHEMA, ENTITIES, LOGGED_RECORDS, RecordType
from runlens.sources.archive import DRIVER_LOG_SCHEMA, EVENT_LOG_SCHEMA, LANDING_SCHEMA
from runlens.sources.event_logs import ACCUMULATOR_PREFIX, ACCUMULATORS, EVENT_NAMES
from tests.builders import make_arrow_table, metrics

CUTOFF = datetime(2024, 1, 30, 23, tzinfo=timezone.utc)

NAMES = [
    "map at Etl.py:1",
    "map at Etl.py:2",
    "Map at Etl.py:1 ",
    "map at :1",
    "",
    "two\r\nlines",
    "two lines",
    'tab\t"quote" \\ \x01 \x1f',
    "café \U0001f680",
    "café Ａ",
    "[SPARK_METRICS][JOB] {}",
]
MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    "null",
    "42",
    "[1,2]",
    '{"a":',
    "{}",
    '{"a":1}{"a":2}',
    "{} x",
]
INVALID_VALUES = [
    "",
    "n/a",
    " 7",
    "+7",
    1.5,
    2**70,
    {"v": 1},
    [1],
    "2024-02-30T00:00:00Z",
    "TRUE",
]
SMALL_NUMBERS = {"spark_job_id": 25, "stage_id": 14, "stage_attempt": 2, "num_tasks": 4}
EVENT_GAPS_MS = [0, 0, 1, -1, 600_000, 600_001, 1_200_001, -3_600_000, 5_400_000]


def write_fuzzed_archive(folder: Path, seed: int, size: int = 300) -> None:
    """Write every table of an archive, with about ``size`` rows each."""
    dice = _ArchiveFuzzer(seed)

    def write(table: str, rows: list, schema: str) -> None:
        dice.shuffle(rows)
        pq.write_table(make_arrow_table(rows, schema), folder / f"{table}.parquet")

    write(
        "lifecycle_events", dice.repeat(list(dice.events(2 * size))), RAW_EVENT_SCHEMA
    )
    write("event_log_lines", list(dice.event_log(2 * size)), EVENT_LOG_SCHEMA)
    log = [
        (f"run-{dice.randrange(6)}/stdout.log", n + 1, dice.log_line())
        for n in range(size)
    ]
    write("driver_log_lines", log, DRIVER_LOG_SCHEMA)
    for entity in ENTITIES:
        stored = [dice.record(entity) for _ in range(size)]
        landed = dice.repeat(
            stored[: size // 6] + [dice.record(entity) for _ in range(size // 2)]
        )
        lines = [
            (
                f"{entity.name}s.jsonl",
                n,
                CUTOFF + timedelta(hours=n % 2),
                dice.text(record),
            )
            for n, record in enumerate(landed, start=1)
        ]
        write(entity.table, dice.repeat(stored), entity.schema)
        write(f"landing_{entity.name}s", lines, LANDING_SCHEMA)


class _ArchiveFuzzer(Random):
    def maybe(self, value: object, null_share: float = 0.08) -> object:
        return None if self.random() < null_share else value

    def repeat(self, rows: list) -> list:
        return rows + [row for row in rows if self.random() < 0.15]

    def name(self) -> str:
        return self.choice(NAMES[: self.choice([2, len(NAMES)])])

    def app_id(self) -> str:
        odd = self.choice(["unknown", "", "APP-1", "app-1 ", "app\n1"])
        return self.choice(
            [odd, *(f"app-{self.randrange(ids)}" for ids in (1, 9, 200, 200))]
        )

    def time(self) -> datetime:
        days = self.choice([0, 0, 0, 1, 2, 7, 9, 16])
        micros = self.choice([0, 0, 0, 999])
        return CUTOFF + timedelta(
            -days, milliseconds=self.choice(EVENT_GAPS_MS), microseconds=micros
        )

    def amount(self) -> int:
        usual = self.sample(range(90, 110), 9)
        return self.choice([0, -1, 1, 1000, 2**20, 3 * 2**20, 2**40, *usual])

    def value(self, column: str, data_type: str) -> object:
        if column.endswith("app_id"):
            return self.app_id()
        if column == "status":
            return self.choice(["SUCCEEDED", "SUCCEEDED", "FAILED", "failed", ""])
        if column == "start_time":
            return self.choice([EPOCH, *(self.time() for _ in range(9))])
        if column in SMALL_NUMBERS:
            return self.randrange(-1, SMALL_NUMBERS[column])
        makers = {"string": self.name, "timestamp": self.time, "bigint": self.amount}
        return makers[data_type]() if data_type in makers else self.random() < 0.7

    def record(self, record_type: RecordType) -> dict:
        return {
            name: self.maybe(self.value(name, kind))
            for name, kind, _ in record_type.fields
        }

    def notation(self, value: object) -> object:
        if isinstance(value, datetime):
            elsewhere = value.astimezone(timezone(timedelta(hours=-3, minutes=-30)))
            naive = str(value.replace(tzinfo=None))
            value = self.choice([to_epoch_ms(value), elsewhere.isoformat(), naive])
        quoted = isinstance(value, int) and self.random() < 0.2
        return json.dumps(value) if quoted else value

    def text(self, record: dict) -> str:
        if self.random() < 0.08:
            return self.choice(MALFORMED_LINES)
        fields = {name: self.notation(value) for name, value in record.items()}
        if self.random() < 0.15:
            typed = [
                name
                for name, value in record.items()
                if isinstance(value, int | datetime)
            ]
            fields[self.choice(typed or ["extra"])] = self.choice(INVALID_VALUES)
        items = [*fields.items(), ("site", {"spark_app_id": "inner"})]
        self.shuffle(items)
        line = json.dumps(dict(items), ensure_ascii=self.random() < 0.5)
        return line.replace("\\t", "\t") if self.random() < 0.5 else line

    def log_line(self) -> str:
        kind = self.choice(LOGGED_RECORDS)
        payload = self.text(self.record(kind))
        chatter = [
            f"INFO worker {self.randrange(9)} is up",
            f"[SPARK_METRICS][ERROR] onJobEnd{self.choice(['', ':', ': ', ': null', ': a: b '])}",
            f"[SPARK_METRICS][{kind.tag}]{payload}",
            f"[SPARK_METRICS][note] [SPARK_METRICS][{kind.tag}] {payload}",
        ]
        tagged = f"{self.choice(['', 'out \U0001f680 '])}[SPARK_METRICS][{kind.tag}] {payload}"
        return self.choice(chatter) if self.random() < 0.25 else tagged

    def events(self, count: int) -> Iterator[dict]:
        kinds = ["APP_START", "APP_END", "JOB_START", "JOB_END", "STAGE_COMPLETED"]
        for number in range(count):
            run_id = self.choice(["long-lived", f"run-{self.randrange(12)}"])
            ends = 0 if run_id == "long-lived" and number < 0.9 * count else 1
            stage_ids = [
                self.maybe(self.randrange(60)) for _ in range(self.randrange(3))
            ]
            measured = metrics(self.amount() % 4000)
            yield {
                "run_id": run_id,
                "seq": number * 2**25 - 5,
                "kind": self.choices(kinds, [1, ends, 6, 5, 9])[0],
                "time_ms": self.choice(
                    [0, *(to_epoch_ms(self.time()) for _ in range(12))]
                ),
                "app_id": self.maybe(self.app_id(), 0.2),
                "app_name": self.maybe(self.name(), 0.2),
                "exit_code": self.choice([None, 0, 1]),
                "job_id": self.maybe(self.randrange(self.choice([3, 60]))),
                "stage_ids": self.maybe(stage_ids),
                "job_result": self.choice(
                    ["JobSucceeded", "JobFailed", "jobsucceeded", None]
                ),
                "stage_id": self.maybe(self.randrange(self.choice([3, 60]))),
                "stage_attempt": self.maybe(self.randrange(2)),
                "stage_name": self.maybe(self.name()),
                "num_tasks": self.maybe(self.randrange(9)),
                "metrics": self.maybe(
                    {name: self.maybe(part) for name, part in measured.items()}
                ),
            }

    def event_log(self, count: int) -> Iterator[tuple]:
        names = [
            ACCUMULATOR_PREFIX + name
            for parts in ACCUMULATORS.values()
            for name in parts
        ]
        for number, event in enumerate(self.events(count)):
            time = self.choice([*[event["time_ms"]] * 20, None, "soon"])
            stage = {
                "Stage ID": event["stage_id"],
                "Stage Attempt ID": self.choice(
                    [event["stage_attempt"], 0, 0, 0, "0", 2**40]
                ),
                "Stage Name": self.choice(
                    [event["stage_name"], event["stage_name"], 7]
                ),
                "Number of Tasks": event["num_tasks"],
                "Parent IDs": [self.randrange(60) for _ in range(self.randrange(5))],
                "Submission Time": self.maybe(
                    event["time_ms"] - self.choice([-5, 0, 10, 20])
                ),
                "Completion Time": time,
                "Failure Reason": self.choice(
                    [None, None, "", f"Lost task {number}.0\n\tat X"]
                ),
                "Accumulables": [
                    {
                        "Name": name,
                        "Value": self.choice([self.amount(), "12", 1.0, "x", None]),
                    }
                    for name in self.choices(
                        [*names, "rows", None], k=self.randrange(12)
                    )
                ],
            }
            line = json.dumps(
                {
                    "Event": self.maybe(EVENT_NAMES[event["kind"]])
                    or "SparkListenerTaskEnd",
                    **dict.fromkeys(
                        ["Timestamp", "Submission Time", "Completion Time"], time
                    ),
                    "App ID": event["app_id"],
                    "App Name": event["app_name"],
                    "ExitCode": event["exit_code"],
                    "Job ID": event["job_id"],
                    "Stage IDs": event["stage_ids"],
                    "Job Result": self.choice(
                        [{"Result": event["job_result"]}, "JobSucceeded"]
                    ),
                    "Stage Info": stage,
                }
            )
            roll = number // 50
            text = line[: len(line) // 2] if self.random() < 0.03 else line
            yield event[
                "run_id"
            ], f"events_{roll}_{event['run_id']}", roll, number % 50 + 1, text
