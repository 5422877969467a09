"""Generate a small test dataset in which nearly every row is an edge case.

All texts and lines are synthetic, including the deliberately corrupted ones.
"""

import random
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import timestamp_at, data_dir

TEXTS = [
    None,
    "",
    "   ",
    "?!",
    "...",
    "the and OF",
    "null",
    "\\N",
    "\\",
    '"',
    '""',
    'say "great", then \\"leave\\"',
    "a|b|c",
    " padded, dull ",
    "\ttab\tgood\t",
    "line\nbreak good",
    "windows\r\nbreak bad",
    "lone\rreturn",
    "trailing break\n",
    "﻿marked great",
    "nul\x00inside",
    "NOT a good Café!",
    "café ΟΔΟΣ İstanbul 日本語 ٣ 🎉",
    "#Good #good#bad ## #_ #é",
    "@ab don't go?",
    "end.Start 3.14 (`quoted`)",
    "great great great lovely superb",
    "awful boring dull weak",
    "plain average okay routine",
    "good, " * 3000,
    "é" * 12_000 + " bad",
]
DUPLICATE_TEXT = "what a great, warm film #Hit"
MODEL_TABLES = ("stop_words", "word_vectors", "logreg_weights", "forest_trees")

CORPUS_FILES = {
    "a/dictionary.txt": [
        "ItemID|SentimentText",
        "1|A warm, funny film",
        "1|A warm, funny film",
        '2|"good | bad"',
        '3|"she said ""dull"""',
        "4|",
        '5|""',
        "6|  back\\slash\\  ",
        '"7"|quoted id',
        "-8|negative id",
        "9223372036854775807|largest id",
        "9223372036854775808|id too large",
        "1.0|fractional id",
        " 9|padded id",
        "|no id",
        "",
        "10",
        "11|one|too many",
        '12|"never closed',
        "ItemID|SentimentText",
        '13|"' + 'long "" | ' * 4000 + '"',
    ],
    "a/sentiment_labels.txt": [
        "ItemID|label",
        *(f"{item_id}|{item_id % 3}" for item_id in range(1, 14)),
        "1|2.0",
        '2|"1"',
        "-8|0",
        "9223372036854775807|1",
        *(f"3|{label}" for label in ("", "-1", "0.5", "9", "NaN", "pos", "1d", "1|1")),
    ],
    "b/dictionary.txt": [
        "1|a header that looks like data",
        "3|same id in another file",
    ],
    "b/readme.txt": ["1|ignored", "2|ignored"],
}
BAD_LOG_LINES = [
    "",
    "2025-02-21T00:15:",
    "2025-02-21T00:15:02.414Z,no prediction",
    "2025-02-21T00:15:02.414Z,one,too many,1.0",
    "2025-02-21T00:15:02.414Z,not a number,n/a",
    "2025-02-21T00:15:02.414Z,not a number,NaN",
    "2025-02-30T00:15:02.414Z,no such day,1.0",
    "2025-02-21,no time of day,1.0",
    '2025-02-21T00:15:02.414Z,"cut off at 1,200',
]


def write(output_dir: Path, *, empty: bool = False) -> str:
    """Write the test tables (schema only if ``empty``) and a copy of the saved model tables."""
    source_dir = Path(data_dir("sf0.001"))
    for name in MODEL_TABLES:
        shutil.copyfile(source_dir / f"{name}.parquet", output_dir / f"{name}.parquet")
    for name, rows in _generate_tables(random.Random(7)).items():
        schema = pq.read_schema(source_dir / f"{name}.parquet")
        records = (
            [] if empty else [dict(zip(schema.names, row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    messages = _generate_messages(rng)
    tables = {
        "phrases": [(rng.choice([None, 1, 1, *range(40)]), text) for text in TEXTS * 3],
        "phrase_labels": [
            (rng.choice([None, 1, *range(45)]), label)
            for label in [0.0, 1.0, 2.0] * 25 + [None, -1.0, 0.5, 9.0, float("inf")] * 2
        ],
        "corpus_lines": [
            (name, line_number, line)
            for name, lines in CORPUS_FILES.items()
            for line_number, line in enumerate(lines, 1)
        ],
        "messages": messages + [messages[3]] * 100 + rng.sample(messages, 20),
        "message_labels": [
            (message_id, rng.choice([0.0, 1.0, 1.0, 2.0, None, -1.0]))
            for message_id in range(-5, 220, 2)
        ],
        "logreg_log": _generate_log_rows(rng, messages),
        "forest_log": _generate_log_rows(rng, messages),
        "log_lines": _generate_log_lines(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_messages(rng: random.Random) -> list[tuple]:
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    before_epoch = timestamp_at(days=-30_000)
    boundaries = [
        timestamp_at(),
        timestamp_at(days=1) - microsecond,
        timestamp_at(days=1),
        timestamp_at(minutes=30),
        timestamp_at(days=15),
        before_epoch,
    ]
    rows = []
    for message_id in range(200):
        received_at = rng.choice(
            [
                *boundaries,
                timestamp_at(hours=3),
                timestamp_at(seconds=rng.uniform(0, 2e6)),
            ]
        )
        lag = rng.choice(
            [
                None,
                microsecond,
                microsecond,
                microsecond,
                day,
                -day,
                day + microsecond,
                -day - microsecond,
            ]
        )
        text = DUPLICATE_TEXT if message_id % 3 == 0 else TEXTS[message_id % len(TEXTS)]
        topic = rng.choice([None, "", "film", "film", "Film"])
        rows.append((message_id, topic, lag and received_at - lag, received_at, text))
    return rows


def _generate_log_rows(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    delays = [
        timedelta(0),
        timedelta(seconds=-2),
        timedelta(hours=24),
        timedelta(hours=24.001),
    ]
    rows = [(999, timestamp_at(days=40), "not in the archive", 1.0)]
    for message_id, _, _, received_at, text in messages:
        if rng.random() < 0.3 or 50 <= message_id < 70:
            continue
        for attempt, delay in enumerate(rng.sample(delays, rng.choice([1, 1, 2, 3]))):
            logged_text = (text or None) if attempt < 2 else "edited on replay"
            rows.append(
                (message_id, received_at + delay, logged_text, float(rng.randrange(3)))
            )
    return rows + [rows[5]] * 60


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for model in ("logreg", "forest", "retired"):
        for part, committed in (("a", True), ("B", True), ("c", False)):
            lines = list(BAD_LOG_LINES)
            for text in [
                *rng.sample(TEXTS[1:], 20),
                *[DUPLICATE_TEXT] * rng.randrange(10, 20),
            ]:
                field = text.replace("\r", " ").replace("\n", " ")
                if "," in field or '"' in field:
                    field = '"' + field.replace('"', '""') + '"'
                timestamp = f"2025-02-21T00:15:0{rng.randrange(3)}.414Z"
                lines.append(f"{timestamp},{field},{rng.randrange(3)}.0")
            rng.shuffle(lines)
            name = f"{model}/{part}.csv"
            rows += [
                (name, line_number, model, committed, line)
                for line_number, line in enumerate(lines, 1)
            ]
    return rows
