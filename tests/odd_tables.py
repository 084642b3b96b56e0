"""Generate small synthetic test tables dominated by edge cases.

Values are sampled from short lists, so ties, duplicates and reverts to earlier values are frequent.
The data is skewed: one trip has a third of all rows, and one of its rows is heavily duplicated.
"""

import hashlib
import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from annals.trips import (
    ROW_IMAGE_SCHEMA,
    NUMERIC_COLUMNS,
    SOURCE_SCHEMA,
    TRACKED_COLUMNS,
    table_path,
)
from annals.trips_sql import KEYED_TRIPS
from tests.support import EPOCH, run_sql, write_tables

# DST starts in New York on this day: clocks skip from 02:00 to 03:00.
START = datetime(2025, 3, 9, 1, 0)

FARES = [
    10.0,
    10.0,
    10.0,
    12.5,
    12.500000001,
    0.0,
    -0.0,
    None,
    math.nan,
    math.inf,
    -3.25,
]
MILES = [2.0, 2.0, 2.0, 2.0, 3.7, 16777216.0, 16777217.0, None]
ZIPS = ["4702"] * 12 + ["04702", "4702 ", "4702\n", "４７０２", "", "None", None]
MALFORMED_KEYS = [
    None,
    "",
    "A",
    "a",
    " a",
    "é",
    "\uff5e",
    "\U0001f695",
    "0" * 64 + "\n",
]
OPS = ["u"] * 12 + ["c"] * 4 + ["d"] * 3 + ["r", "U", " u", "", None]
BATCH_IDS = [-3, 0, 7, 2**40]


class EdgeCaseTableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.keys = [hashlib.sha256(bytes([i])).hexdigest() for i in range(25)]

    def sometimes(self, value, null_rate=0.06):
        return None if self.random.random() < null_rate else value

    def key(self):
        draw = self.random.random()
        return (
            self.keys[0]
            if draw < 0.33
            else self.pick(MALFORMED_KEYS if draw > 0.9 else self.keys)
        )

    def time(self):
        micros = self.pick([0, 0, 0, 0, 1_000, 500_000, 999_999])
        return START + timedelta(
            minutes=15 * self.random.randrange(30), microseconds=micros
        )

    def millis(self):
        return (self.time() - EPOCH) // timedelta(milliseconds=1)

    def past_time(self):
        base_dates = [datetime(2025, 2, 1), datetime(2025, 2, 15), datetime(2025, 3, 1)]
        jittered_date = self.pick(base_dates) + timedelta(
            days=self.pick([-2, -1, 0, 0, 1])
        )
        return self.pick([jittered_date, self.time()])

    def image(self, key):
        if self.random.random() < 0.02:
            return dict.fromkeys(ROW_IMAGE_SCHEMA.names)
        timestamps = [self.sometimes(START), self.sometimes(self.time())]
        tracked_values = [
            self.pick(FARES),
            self.pick(MILES),
            self.pick(ZIPS),
            self.pick(ZIPS),
        ]
        if self.random.random() < 0.4:
            tracked_values = [self.pick([10.0, 12.5]), 2.0, "4702", "4702"]
        return dict(zip(ROW_IMAGE_SCHEMA.names, [key, *timestamps, *tracked_values]))

    def with_copies(self, rows, hot_row):
        """Duplicate 10% of the rows, add 50 copies of ``hot_row``, and shuffle the result."""
        rows = rows + self.random.sample(rows, len(rows) // 10) + [hot_row] * 50
        self.random.shuffle(rows)
        return rows

    def source_trips(self):
        times = [START, START + timedelta(minutes=90, microseconds=250_000), None]
        times.append(datetime(1969, 12, 31, 23, 59, 59, 999_500))
        numbers = [2.0, 10.0, 10.0, None, 0.0005, 1e7, -12.35, math.nan]
        choices = [
            times,
            times,
            numbers,
            numbers,
            [4702, 4702, 900, None],
            [4702, 10001, None],
        ]
        rows = [
            dict(zip(SOURCE_SCHEMA.names, map(self.pick, choices))) for _ in range(40)
        ]
        valid_row = dict(
            zip(SOURCE_SCHEMA.names, [START, START, 2.0, 10.0, 4702, 4702])
        )
        rows += [
            valid_row,
            valid_row | {"pickup_zip": None},
            valid_row | {"dropoff_zip": None},
        ]
        return self.with_copies(rows, dict.fromkeys(SOURCE_SCHEMA.names))

    def event(self):
        key, op = self.key(), self.pick(OPS)
        old_key = self.key() if self.random.random() < 0.08 else key
        return {
            "op": op,
            "before": self.sometimes(self.image(old_key), 0.9 if op == "c" else 0.06),
            "after": self.sometimes(self.image(key), 0.8 if op == "d" else 0.04),
            "ts_ms": self.sometimes(self.pick([self.millis()] * 30 + [-1, 1741480000])),
        }

    def trip_changes(self):
        ids = self.random.sample(range(-50, 5000), 500)
        rows = [
            {"change_id": n, "batch_id": self.pick(BATCH_IDS), **self.event()}
            for n in ids
        ]
        image = self.image(self.keys[0])
        hot_row = rows[0] | {
            "change_id": 5000,
            "op": "u",
            "after": image,
            "ts_ms": self.millis(),
        }
        redelivered = [
            row | {"change_id": 6000 + i, "batch_id": self.pick(BATCH_IDS)}
            for i, row in enumerate(rows[:30])
        ]
        return self.with_copies(rows + redelivered, hot_row)

    def payload(self):
        """Return a random change event as JSON, often deliberately corrupted."""
        message = self.event()
        for image in filter(None, (message["before"], message["after"])):
            for name, value in image.items():
                if isinstance(value, datetime):
                    image[name] = f"{value.isoformat()}Z"
                elif isinstance(value, float) and not math.isfinite(value):
                    image[name] = 7
            if self.random.random() < 0.1:
                image["tip_amount"] = self.pick([1.5, 2, None, 1.5, "some"])
        if self.random.random() < 0.3:
            target = self.pick(
                [message, message["before"] or {}, message["after"] or {}]
            )
            name = self.pick([*target, "Op", "Trip_Id", "note"])
            target[name] = self.pick(
                [1, 1.5, "x", True, [], {}, None, "2025-02-30T08:00:00Z"]
            )
            target.pop(self.pick([*target, None, None]), None)
        text = json.dumps(
            message, indent=self.pick([None, 1]), sort_keys=self.pick([True, False])
        )
        return self.pick(
            [text] * 40 + [None, "", "null", "[1]", "{}", text[:-1], f"{text} x"]
        )

    def change_messages(self):
        return [
            {"message_id": 3 * i, "received_at": self.time(), "payload": self.payload()}
            for i in range(300)
        ]

    def trip_history(self):
        rows = []
        for key in self.keys[:1] * 12 + self.keys[:-4] + MALFORMED_KEYS:
            starts = sorted(self.past_time() for _ in range(self.random.randint(1, 6)))
            for start, end in zip(starts, [*starts[1:], None]):
                closes_hot_trip = key == self.keys[0] and end is None and len(rows) > 6
                end = self.time() if closes_hot_trip else end
                validity = {
                    "valid_from": self.sometimes(start),
                    "valid_to": self.pick([end] * 10 + [None, self.past_time()]),
                    "is_current": self.pick([end is None] * 25 + [True, False, None]),
                }
                rows.append(self.image(key) | validity)
        hot_row = rows[0] | {"valid_from": START, "is_current": False}
        return self.with_copies(rows, hot_row)

    def trip_snapshots(self):
        times = [
            START + timedelta(minutes=45 * n, microseconds=700 * n) for n in range(40)
        ]
        rows = [
            {"snapshot_ts": self.pick(times), **self.image(self.key())}
            for _ in range(400)
        ]
        rows.append(
            {"snapshot_ts": times[20] + timedelta(seconds=1), **self.image(None)}
        )
        return self.with_copies(rows, rows[0] | {"trip_id": self.keys[0]})

    def trip_adjustments(self):
        amounts = [1.0, 1.0, -1.0, 0.1, 0.25, -5000.0, 0.0, None, math.nan, 1e6, 1e-9]
        # The hot key's adjustments may all be rejected, so skew a few other keys too.
        return [
            {
                "adjustment_id": adjustment_id,
                "trip_id": self.pick([self.key(), self.pick(self.keys[1:4])]),
                "field_name": self.pick([*TRACKED_COLUMNS * 4, "Fare_Amount", None]),
                "amount": self.pick(amounts),
                "ts_ms": self.millis() // 60_000 * 60_000,
                "note": self.pick([None, "", "two\nlines"]),
            }
            for adjustment_id in self.random.sample(range(5000), 600)
        ]

    def trip_lookups(self):
        return [
            {
                "lookup_id": i,
                "trip_id": self.key(),
                "as_of": self.sometimes(self.past_time()),
            }
            for i in range(300)
        ]

    def correction_rules(self):
        bounds = [
            None,
            None,
            START,
            START + timedelta(minutes=90, microseconds=250_000),
        ]
        rows = [
            {
                "batch_id": self.pick(BATCH_IDS),
                "pickup_zip": self.pick(
                    [None, "900", self.pick(ZIPS), self.pick(ZIPS)]
                ),
                "pickup_from": self.pick(bounds),
                "pickup_to": self.pick(bounds),
                "field_name": self.pick([*NUMERIC_COLUMNS * 4, "pickup_zip", None]),
                "amount": self.pick(
                    [1.0, 1.0, -1.0, -1.0, 0.1, 0.0, None, math.nan, 1e6]
                ),
                "ts_ms": self.millis(),
            }
            for _ in range(60)
        ]
        return [{"rule_id": i, **row} for i, row in enumerate(rows + rows[:10])]

    def erasure_requests(self):
        keys = [
            None,
            "",
            "unknown",
            self.keys[-1],
            self.keys[-1],
            self.keys[-2],
            self.keys[7],
        ]
        return [{"request_id": i, "trip_id": key} for i, key in enumerate(keys)]

    def events(self):
        rows = [
            {
                "event_id": self.random.randrange(5),
                "ts": self.sometimes(
                    START + timedelta(hours=23 * self.random.randrange(40))
                ),
                "user_id": self.sometimes(self.pick([1, 1, 2, 3, 4])),
                "event_type": self.pick(["view", "click", None]),
                "value": self.pick(FARES),
                "props": self.pick(MALFORMED_KEYS),
            }
            for _ in range(300)
        ]
        return self.with_copies(rows, rows[0])

    def lineitem(self):
        rows = [
            {
                "l_orderkey": self.random.randrange(3),
                "l_partkey": self.sometimes(self.pick([1, 1, 2])),
                "l_suppkey": self.sometimes(self.pick([1, 1, 2])),
                "l_linenumber": self.pick([1, 2, None]),
                "l_discount": self.pick([0.0, 0.0, 0.05, None, math.nan]),
                "l_tax": self.pick([0.02, 0.02, 0.02, None]),
                "l_shipdate": self.sometimes(self.time()),
            }
            for _ in range(300)
        ]
        return self.with_copies(rows, rows[0])


def write_edge_case_tables(output_dir, seed=1):
    """Write all input tables to ``output_dir`` and return its path as a string."""
    generator = EdgeCaseTableGenerator(seed)
    data_dir = write_tables(output_dir, source_trips=generator.source_trips())
    generator.keys += sorted(set(run_sql(KEYED_TRIPS, data_dir)["trip_id"].to_pylist()))
    write_tables(
        output_dir,
        trip_changes=generator.trip_changes(),
        change_messages=generator.change_messages(),
        trip_history=generator.trip_history(),
        trip_snapshots=generator.trip_snapshots(),
        trip_adjustments=generator.trip_adjustments(),
        trip_lookups=generator.trip_lookups(),
        correction_rules=generator.correction_rules(),
        erasure_requests=generator.erasure_requests(),
    )
    pq.write_table(
        pa.Table.from_pylist(generator.events()), table_path(data_dir, "events")
    )
    pq.write_table(
        pa.Table.from_pylist(generator.lineitem()), table_path(data_dir, "lineitem")
    )
    return data_dir
