"""Small test tables full of edge cases. All data, including the corrupted text, is synthetic.

The data is skewed: one sensor has over a third of the rows, and its timestamp is constant for a run of them.
Each table is a directory of ``NUM_PARTS`` files in arrival order, with the rows shuffled within each file.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NUM_PARTS = 3
START_S = 1_778_457_000

PLAIN_IDS = [
    "sensor_2",
    "sensor_3",
    "Sensor_1",
    "sensor_1 ",
    "",
    "__",
    "_a__b_",
    "é😀_7",
    "é",
    '"q"',
    "b\\s",
    "#x",
    "null",
]
EDGE_CASE_IDS = [
    *PLAIN_IDS,
    "a,b",
    " pad ",
    "line\nbreak",
    "cr\r\nlf",
    "lone\rcr",
    '""',
    None,
]
EDGE_CASE_TEMPERATURES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    85.0,
    -127.0,
    0.0,
    -0.1,
    20.0,
    1 / 3,
    1.5e-4,
    2e7,
]
EDGE_CASE_LINES = [
    "",
    "id,epoch_s,temperature",
    "a,1",
    "a;1;2",
    ",,",
    "a,1.0,2",
    "a, 1,2",
    "a,9223372036854775808,2",
    "a,-9223372036854775808,2",
    "a,١,2",
    "a,1,NaN",
    "a,1,1e999",
    "a,1,2d",
    "a,1,\t2",
    "a,1,2 ",
    "a,1,.",
    "a,+01,  5.  ,extra,fields",
    ",-1,.5e-3",
    "glued,1778457000,21.5glued,1778457001,22",
    "sensor_3,1778457000000,1.7785089421778508e20",
    "sensor_2,0,21,5",
]
WORDS = [
    "the",
    "the",
    "the",
    "the",
    "The",
    "fox",
    "fox,",
    "end.",
    "what?!",
    "é",
    "é",
    "😀",
    "温度",
    "a\tb",
    "a b",
    "",
    "",
]
EDGE_CASE_TEXTS = ["", " ", "   ", " lead", "trail  ", ",.", "!a", "x" * 3000]
INVALID_UTF8 = [
    b"\xff",
    b"caf\xc3",
    b"\xe6\xb8 cut",
    b"\xf0\x9f\x98",
    b"\xed\xa0\x80",
    b"\xc0\xaf x",
    b"two\nlines",
    b"",
]


def _generate_readings(rng: random.Random, count: int, ids: list) -> list[tuple]:
    rows, clock, seq = [], START_S, 0
    for i in range(count):
        seq += rng.randint(1, 40)
        is_stuck = 0.28 < i / count < 0.40
        clock += (
            0
            if is_stuck
            else rng.choice([0, 0, 1, 1, 2, 9, 30, 700 if rng.random() < 0.1 else 3])
        )
        sensor = "sensor_1" if is_stuck or rng.random() < 0.3 else rng.choice(ids)
        epoch_s = clock
        if rng.random() < 0.2 and not is_stuck:
            epoch_s = rng.choice(
                [
                    clock - 1,
                    clock - 1,
                    clock - 2,
                    clock - 15,
                    clock - 900,
                    None,
                    -1,
                    0,
                    clock * 1000,
                ]
            )
        baseline = 20 + 15 * (len(sensor or "") % 5 - 2) + i / 200
        temperature = (
            rng.choice(EDGE_CASE_TEMPERATURES)
            if rng.random() < 0.12
            else round(baseline + rng.gauss(0, 0.6), 1)
        )
        rows.append(
            (seq, *rng.choice(rows)[1:])
            if rows and rng.random() < 0.05
            else (seq, sensor, epoch_s, temperature)
        )
    return rows


def readings(rng: random.Random) -> list[tuple]:
    rows = _generate_readings(rng, 700, EDGE_CASE_IDS)
    rare_sensor_rows = [
        ("once", START_S, 5.0),
        ("no_number", START_S, None),
        ("no_number", START_S, math.nan),
        ("cold", START_S, -math.inf),
    ]
    constant_rows = [("steady", START_S, 0.1)] * 3
    return rows + [
        (rows[-1][0] + i + 1, *row)
        for i, row in enumerate(rare_sensor_rows + constant_rows)
    ]


def _generate_sensor_line(rng: random.Random, row: tuple, edge_case_rate: float) -> str:
    return (
        rng.choice(EDGE_CASE_LINES)
        if rng.random() < edge_case_rate
        else f"{row[1]},{row[2]},{row[3]}"
    )


def sensor_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for row in _generate_readings(rng, 600, PLAIN_IDS):
        is_complete = (
            row[2] is not None and row[3] is not None and math.isfinite(row[3])
        )
        name = (
            rng.choice(["big", "big", "small", "mixed"])
            if is_complete
            else rng.choice(["mixed", "bad"])
        )
        rows.append(
            (
                row[0],
                f"{name}.txt",
                _generate_sensor_line(rng, row, 0.3 * (name in ("mixed", "bad"))),
            )
        )
    extra_lines = [
        *EDGE_CASE_LINES,
        "flat,1,35.8",
        "flat,1,35.8",
        "flat,1,35.8",
        "flat,1,36",
        "only,1,-4",
    ]
    return rows + [
        (rows[-1][0] + i + 1, "odd.txt", line) for i, line in enumerate(extra_lines)
    ]


def _generate_text(rng: random.Random) -> str:
    words = [
        rng.choice(WORDS) if rng.random() < 0.85 else f"code-{rng.randrange(999)}"
        for _ in range(rng.randint(1, 9))
    ]
    return rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.15 else " ".join(words)


def _to_utc_datetime(epoch_s: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(epoch_s, dt.timezone.utc)


def text_lines(rng: random.Random) -> list[tuple]:
    timestamps = [
        None,
        _to_utc_datetime(START_S),
        _to_utc_datetime(START_S + 599.999999),
        _to_utc_datetime(START_S + 600),
        _to_utc_datetime(START_S + 5000),
        _to_utc_datetime(-0.5),
    ]
    rows = [
        (
            3 * i + 1,
            rng.choice(["one", "one", "two", "", None]),
            rng.choice(timestamps),
            _generate_text(rng),
        )
        for i in range(150)
    ]
    return [
        *rows,
        (1000, "mute", timestamps[1], "  "),
        (1001, "terse", timestamps[1], "hi hi"),
    ]


def topic_messages(rng: random.Random) -> list[tuple]:
    messages = [
        ("readings", _generate_sensor_line(rng, row, 0.1).encode())
        for row in _generate_readings(rng, 250, PLAIN_IDS)
    ]
    messages += [("words", _generate_text(rng).encode()) for _ in range(120)]
    messages += [
        (topic, value)
        for topic in ("words", "Words")
        for value in [*INVALID_UTF8, None]
    ]
    messages += [
        ("readings", value)
        for value in [
            None,
            b"caf\xc3,1778457000,2",
            b"a,1,2\n",
            b"two\nlines,1778457000,2",
        ]
    ]
    rng.shuffle(messages)
    offsets, rows = {}, []
    for topic, value in messages:
        partition = rng.choice([0, 0, 1, 7])
        offsets[topic, partition] = offsets.get(
            (topic, partition), 60 + 2**33 * partition
        ) + rng.choice([1, 1, 1, 3])
        rows.append(
            (
                offsets[topic, partition],
                topic,
                partition,
                rng.choice([None, _to_utc_datetime(START_S)]),
                rng.choice([None, b"k"]),
                value,
            )
        )
    rows += rng.choices(rows, k=40) + [rows[0]] * 60
    rng.shuffle(rows)
    return rows


def temp_changes(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(500):
        sensor = (
            "sensor_1"
            if rng.random() < 0.45
            else rng.choice(["sensor_2", "", "gone", "é😀_7", None])
        )
        temperature = (
            20.5
            if rng.random() < 0.6
            else rng.choice([None, math.nan, math.inf, -0.1, -10.0, 0.0, 30.0])
        )
        rows.append(
            (7 * i + 2, rng.random() < (0.4 if i < 200 else 0.56), sensor, temperature)
        )
    extra_changes = [
        (True, "tidy", 1.0),
        (False, "tidy", 1.0),
        (True, "tidy", 2.0),
        (False, "never_added", 3.0),
        (False, "gone", 0.0),
    ]
    return rows + [(9000 + i, *row) for i, row in enumerate(extra_changes)]


def sensor_snapshot(rng: random.Random) -> list[tuple]:
    past_s, future_s = START_S - 50, START_S + 10**7
    return [
        ("sensor_1", past_s, 1.0),
        ("sensor_2", future_s, 2.0),
        ("sensor_3", None, None),
        ("retired", None, math.nan),
        ("once", START_S, 3.0),
        ("gone", past_s, 4.0),
    ]


def events(rng: random.Random) -> list[tuple]:
    timestamps = [
        None,
        *[
            _to_utc_datetime(START_S + offset).replace(tzinfo=None)
            for offset in (0, 599.999999, 600, 601, 86_400)
        ],
    ]
    return [
        (i % 50, rng.choice(timestamps), rng.choice(["view", "view", "View", "", None]))
        for i in range(120)
    ]


def documents(rng: random.Random) -> list[tuple]:
    texts = [
        "\r\n".join(_generate_text(rng) for _ in range(rng.randint(1, 4)))
        for _ in range(30)
    ]
    return list(enumerate([*texts, texts[0], None, "", "\n\n", "a\rb\nc  a"]))


_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_TABLE_SPECS = {
    "sensor_readings": (
        readings,
        {
            "seq": pa.int64(),
            "id": pa.string(),
            "epoch_s": pa.int64(),
            "temperature": pa.float64(),
        },
    ),
    "sensor_lines": (
        sensor_lines,
        {"line_id": pa.int64(), "file_name": pa.string(), "line": pa.string()},
    ),
    "text_lines": (
        text_lines,
        {
            "line_id": pa.int64(),
            "sender": pa.string(),
            "sent_at": _UTC_TIMESTAMP,
            "line": pa.string(),
        },
    ),
    "topic_messages": (
        topic_messages,
        {
            "msg_offset": pa.int64(),
            "topic": pa.string(),
            "partition_no": pa.int64(),
            "produced_at": _UTC_TIMESTAMP,
            "msg_key": pa.binary(),
            "msg_value": pa.binary(),
        },
    ),
    "temp_changes": (
        temp_changes,
        {
            "seq": pa.int64(),
            "is_add": pa.bool_(),
            "id": pa.string(),
            "temperature": pa.float64(),
        },
    ),
    "sensor_snapshot": (
        sensor_snapshot,
        {"id": pa.string(), "epoch_s": pa.int64(), "temperature": pa.float64()},
    ),
    "events": (
        events,
        {"event_id": pa.int64(), "ts": pa.timestamp("us"), "event_type": pa.string()},
    ),
    "documents": (documents, {"doc_id": pa.int64(), "text": pa.string()}),
}


def generate_table_rows(name: str, seed: int = 0) -> list[tuple]:
    """Generate the rows of the named table in arrival order."""
    return _TABLE_SPECS[name][0](random.Random(f"{name}-{seed}"))


def deliver(table_dir: Path, name: str, rows: list[tuple]) -> None:
    """Append the rows to a table as one Parquet file, with a later modification time than the existing files."""
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    schema = pa.schema(_TABLE_SPECS[name][1])
    shuffled = random.Random(part_index).sample(rows, len(rows))
    path = table_dir / f"part-{part_index}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in shuffled], schema
        ),
        path,
    )
    os.utime(path, (START_S + part_index, START_S + part_index))


def split_into_parts(
    rows: list[tuple], num_parts: int = NUM_PARTS
) -> list[list[tuple]]:
    return [
        rows[len(rows) * part // num_parts : len(rows) * (part + 1) // num_parts]
        for part in range(num_parts)
    ]


def write_all_tables(data_dir: Path, seed: int = 0, empty: bool = False) -> None:
    for name in _TABLE_SPECS:
        for rows in (
            [[]] if empty else split_into_parts(generate_table_rows(name, seed))
        ):
            deliver(data_dir / f"{name}.parquet", name, rows)
