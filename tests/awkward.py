"""Generate a small synthetic dataset in which nearly every row is an edge case.

Values are sampled from short lists to produce many ties, duplicates and hot keys. Some lines are deliberately malformed.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from playmart import schema
from tests.builders import with_source_position, to_epoch_millis, write_rows

NAN = float("nan")
TITLES = [
    *["Intro"] * 6,
    *(
        "intro",
        " Intro ",
        "Intros",
        "Into",
        "ntr",
        "It's Late",
        "Its late",
        "a|b",
        "NaN",
        "0042",
        "",
        "x",
        "'",
    ),
    *(
        "Café",
        "Cafe\u0301",
        "CAFÉ",
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        '"q"',
        "Жук 🎵",
        "Жук ｚ",
        "la " * 900,
    ),
]
NAMES = [*["Birch"] * 4, "birch ", "Cedar", "O'Ash", "", "Élan", "élan", "Birch; Cedar"]
DURATIONS = [200.0, 200.0, 200.5, 199.99, 0.0, -1.0, 0.001, 3600.0, 86400.0, 86400.5]
RAW_USER_IDS = [
    *["417"] * 8,
    "0417",
    "0",
    "1",
    "2",
    "3",
    "4",
    "9" * 18,
    "9" * 19,
    "",
    "guest",
    "5\n",
    "٣",
    "-1",
    " 2",
]
USER_IDS = [417, 417, 417, 0, 1, 2, 7, 10**12]
PAGES = [
    *["NextSong"] * 14,
    "nextsong",
    "NextSong ",
    "Home",
    "Upgrade",
    "Upgrade",
    "Submit Upgrade",
    "",
]
LEVELS = ["free", "free", "paid", "paid", "Paid", ""]
LOCATIONS = [
    "Aln-Bry, QB-ZC",
    "Aln, QB",
    "A, B, ZC-ZC--QB",
    "Aln",
    "Aln, ",
    "Aln, -",
    "",
    "A\nB, qb ",
]
USER_AGENTS = [
    '"App/4 (Desk 1; x)"',
    "App (Phone)",
    "App () (Late)",
    "App (",
    "App (a(b\tc",
    "App",
    "",
]
# Day and year boundaries, plus the hours that DST repeats and skips in the test time zone.
BASE_TIMESTAMPS = [
    *["2024-12-30 00:00"] * 4,
    *(
        "2024-12-31 00:00",
        "2025-01-06 00:00",
        "2024-12-23 12:00",
        "2025-02-10 05:00",
        "2025-02-24 00:00",
    ),
    *("2024-11-03 01:00", "2024-11-03 08:30", "2025-03-09 02:00"),
]
OFFSETS = [0, 0, 0, -1, 1, 120, 100_000, 200_000, 1_800_000, 3_600_000, 3_600_001]
EDGE_CASE_TIMESTAMPS = [
    0,
    -1,
    4_102_444_799_999,
    4_102_444_800_000,
    1_735_516_800_000_000,
    2**63 - 1,
]
TYPE_MISMATCH_VALUES = ["7", "", 1.5, 2.0, True, [1], {"a": 1}, 2**31, 2**63]


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability: float = 0.06) -> bool:
        return self.random.random() < probability

    def with_nulls(self, row: dict, keep: tuple[str, ...] = ()) -> dict:
        return {
            name: None if name not in keep and self.sometimes() else value
            for name, value in row.items()
        }

    def ts(self) -> int:
        return to_epoch_millis(self.pick(BASE_TIMESTAMPS)) + self.pick(OFFSETS)

    def time(self) -> datetime:
        return datetime(1970, 1, 1) + timedelta(milliseconds=self.ts())

    def song_id(self) -> str:
        return self.pick(["S1", "S1", "s1", "", *(f"S{i}" for i in range(30))])

    def artist_id(self) -> str:
        return self.pick(["A1", "A1", "A1", "", *(f"A{i}" for i in range(14))])

    def event(self) -> dict:
        return self.with_nulls(
            {
                "artist": self.pick(NAMES),
                "auth": "Logged In",
                "firstName": self.pick(["Ann", "Bo", ""]),
                "gender": self.pick(["F", "M", ""]),
                "itemInSession": self.pick(
                    [-1, 0, 1, 2, 4, 63, 64, 65, 128, 2**63 - 1]
                ),
                "lastName": self.pick(["Lee", "O'Ray"]),
                "length": self.pick(DURATIONS),
                "level": self.pick(LEVELS),
                "location": self.pick(LOCATIONS),
                "method": "PUT",
                "page": self.pick(PAGES),
                "registration": 1.7e12,
                "sessionId": self.pick([1, 1, 1, 2, 3, -4, 2**40]),
                "song": self.pick(TITLES),
                "status": 200,
                "ts": (
                    self.pick(EDGE_CASE_TIMESTAMPS) if self.sometimes() else self.ts()
                ),
                "userAgent": self.pick(USER_AGENTS),
                "userId": self.pick(RAW_USER_IDS),
            }
        )

    def record(self) -> dict:
        return self.with_nulls(
            {
                "num_songs": 1,
                "artist_id": self.artist_id(),
                "artist_latitude": self.pick([1.5, -0.25]),
                "artist_longitude": 2.0,
                "artist_location": self.pick(LOCATIONS),
                "artist_name": self.pick(NAMES),
                "song_id": self.song_id(),
                "title": self.pick(TITLES),
                "duration": self.pick(DURATIONS),
                "year": self.pick([0, 1999]),
            }
        )

    def fact(self, songplay_id: int) -> dict:
        return {
            "songplay_id": songplay_id,
            "start_time": self.time(),
            "user_id": self.pick(USER_IDS),
            "level": self.pick(LEVELS),
            "song_id": self.song_id(),
            "artist_id": self.artist_id(),
            "session_id": self.pick(["1", "1", "2", "", "9"]),
            "location": self.pick(LOCATIONS),
            "user_agent": self.pick(USER_AGENTS),
        }

    def json_text(self, fields: dict) -> str:
        sampled_fields = [
            (name, value) for name, value in fields.items() if not self.sometimes(0.02)
        ]
        values = {
            name: self.pick(TYPE_MISMATCH_VALUES) if self.sometimes(0.02) else value
            for name, value in sampled_fields
        }
        if self.sometimes():
            values = {
                "Page": "x",
                "device": {"ts": "inner"},
                **dict(reversed(values.items())),
            }
        text = json.dumps(
            values, ensure_ascii=self.sometimes(0.5), separators=(",", ":")
        )
        corrupted = [
            text[:-9],
            text + text,
            text + " x",
            f"[{text}]",
            "",
            " \t",
            "null",
            "7",
            f" {text}\r",
            "{}",
        ]
        return self.pick(corrupted) if self.sometimes(0.15) else text

    def transfer_line(self) -> str:
        def format_field(value: object) -> str:
            text = "NaN" if value is None else str(value)
            return (
                "'" + text.replace("'", "''") + "'"
                if "|" in text or "'" in text or self.sometimes()
                else text
            )

        event = self.event()
        invalid_timestamps = [
            None,
            "2025-02-30 10:00:00.000",
            "2025-01-05 10:00:00",
            "2025-01-05T10:00:00.000",
            "",
        ]
        values = [
            (
                self.pick(invalid_timestamps)
                if self.sometimes()
                else self.time().isoformat(" ", "milliseconds")
            ),
            *(
                event[name]
                for name in (
                    "userId",
                    "level",
                    "song",
                    "artist",
                    "sessionId",
                    "location",
                    "userAgent",
                )
            ),
            self.pick(
                [
                    *DURATIONS,
                    None,
                    "+1e2",
                    "1e999",
                    "Infinity",
                    "n/a",
                    "",
                    " 1",
                    "1d",
                    "0x10",
                ]
            ),
        ]
        line = "|".join(map(format_field, values))
        return (
            self.pick([line + "|", line.rpartition("|")[0], line + "|'open", ""])
            if self.sometimes()
            else line
        )


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    gen = _DataGenerator(seed)
    log_paths = [
        "logs/b.json",
        "logs/B.json",
        "logs/deep/é.json",
        "top.json",
        "logs/b.json.tmp",
    ]
    events = [gen.event() for _ in range(350)]
    events += (
        [{**event, "length": NAN} for event in events[:8]]
        + events[:40]
        + [events[0]] * 30
    )
    gen.random.shuffle(events)
    valid_line = {
        "line": json.dumps(
            {**gen.event(), "page": "NextSong", "ts": gen.ts(), "userId": 417}
        )
    }
    song_paths = [
        f"songs/{gen.pick('aAé')}/{i}.{gen.pick(['json'] * 9 + ['JSON'])}"
        for i in range(90)
    ]
    time_field_limits = {
        "hour": 23,
        "day": 31,
        "week": 53,
        "month": 12,
        "year": 2,
        "weekday": 6,
    }

    source_tables = {
        schema.LOG_EVENTS: [
            {
                **event,
                "file_path": log_paths[i % len(log_paths)],
                "line_no": 1 + 500 * i,
            }
            for i, event in enumerate(events)
        ],
        schema.LOG_LINES: [
            *(
                row
                for path in log_paths
                for row in with_source_position(
                    path, [{"line": gen.json_text(gen.event())} for _ in range(50)]
                )
            ),
            *with_source_position(
                "logs/good.json", [valid_line, {"line": ""}, valid_line]
            ),
            *with_source_position("logs/blank.json", [{"line": " "}]),
        ],
        schema.SONG_RECORDS: [
            {"file_path": path, **gen.record()} for path in song_paths
        ],
        schema.SONG_FILES: [(path, gen.json_text(gen.record())) for path in song_paths],
        schema.TRANSFER_LINES: with_source_position(
            "plays.csv", [{"line": gen.transfer_line()} for _ in range(250)]
        ),
        schema.SONGPLAY_BATCHES: [
            {
                "entry_no": entry_no,
                "batch_id": entry_no // 2,
                **gen.with_nulls(gen.fact(gen.pick(range(550, 700)))),
            }
            for entry_no in range(60)
        ],
    }
    stored_tables = {
        schema.SONGPLAYS: [gen.fact(songplay_id) for songplay_id in range(0, 600, 2)],
        schema.USERS: [
            dict(
                user_id=user_id,
                first_name="Cy",
                last_name="",
                gender=gen.pick("FM "),
                level=gen.pick(LEVELS),
            )
            for user_id in (417, 0, 2, 8, 9, 10**12)
        ],
        schema.SONGS: [
            dict(
                song_id=song_id,
                title=gen.pick(TITLES),
                artist_id=gen.artist_id(),
                year=gen.pick([0, 1999]),
                duration=gen.pick([*DURATIONS, NAN]),
            )
            for song_id in ["", *(f"S{i}" for i in range(22))]
        ],
        schema.ARTISTS: [
            dict(artist_id=f"A{i}", name=gen.pick(NAMES), location="")
            for i in range(10)
        ],
        schema.TIME: [
            {
                "start_time": start_time,
                **{
                    field: gen.random.randint(0, limit)
                    for field, limit in time_field_limits.items()
                },
            }
            for start_time in sorted({gen.time() for _ in range(150)})
        ],
    }
    for table, rows in source_tables.items():
        write_rows(folder / f"{table.name}.parquet", table, rows)
    for table, rows in stored_tables.items():
        rows_with_nulls = [gen.with_nulls(row, keep=table.required) for row in rows]
        write_rows(folder / f"stored_{table.name}.parquet", table, rows_with_nulls)
