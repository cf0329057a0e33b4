"""Generators for small edge-case tables. All names and malformed values are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from tests.support import write_table
from timepoint import schemas

DATASET_NAMES = ["november", "december", "new_year", "new_year", " Late/007", ""]
# The test session's time zone has a DST gap from 02:00 to 03:00 on 10 March 2024.
DATES = [
    date(2024, 3, 8),
    date(2024, 3, 9),
    date(2024, 3, 10),
    date(2024, 3, 10),
    date(2024, 3, 13),
]
ROUTES = ["900", "900", "900", "007", "7", "K12", " k12 ", "k12\t", "", " "]
VARIANTS = ["900-1", "900-1", "900-2", "a_b", "a", "nan", "", "Z-1", "￮", "\U0001f68c"]
SUBURBS = ["Hub", "Hub", "hub ", "c", "b_c", "Åby, North", "O'Hare\xa0", "ÉTANG", ""]
CAPACITY_BUCKETS = [
    "packed",
    "Packed ",
    "aisle in use",
    "seats free",
    "not counted",
    "packed\t",
]
VALID_CLOCKS = [
    f"{hour:02d}:{minute:02d}"
    for hour in (0, 2, 8, 15, 23)
    for minute in (0, 3, 14, 15, 31, 59)
]
INVALID_CLOCKS = [
    "7:05",
    "07:05:30",
    "24:00",
    "08:60",
    "--:--",
    "",
    " ",
    "08:15\t",
    "+8:15",
    "０８:１５",
]
CLOCKS = [*VALID_CLOCKS * 3, *INVALID_CLOCKS, " 08:14 ", "12:00", "17:59", "18:00"]

DATE_CELLS = [
    "10/MAR/24",
    "09/mar/24",
    "29/Feb/24",
    "31/DEC/99",
    "29/FEB/23",
    "2024-03-10",
    "9/MAR/24",
    "10/MAR/2024",
    "10/March/24",
    " 10/MAR/24",
    "10/MAR/24x",
    "",
]
NUMBER_CELLS = [
    "12",
    "007",
    "+5",
    "-3",
    " 4",
    "4 ",
    "4.0",
    "1e3",
    "-4.5E-2",
    "2147483648",
    "9223372036854775808",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "n/a",
    '""',
    '"1,000"',
    "",
]
NUMBER_LIST_STRINGS = [
    "[]",
    " [ ] ",
    "[1]",
    " [ 1 , -2.5e1,+3 ] ",
    "[1.0, 2.5",
    "1.0, 2.5]",
    "[1; 2]",
    "[1, nan]",
    "[1,]",
    "[,1]",
    "[[1]]",
    "[1 2]",
    "[1]x",
    "[Infinity]",
    "[1,\t2]",
    "[1]\n",
    "",
    None,
]
START_TIME_STRINGS = [
    "2024-03-10 02:30:00",
    "2024-03-10 02:30:00",
    "2024-02-30 00:00:00",
    "2024-03-10 24:00:00",
    "31/12/2024 11:30",
    "2024-03-10",
    " 2024-03-10 02:30:00",
    "2024-03-10T02:30:00",
    None,
]


def _inject_nulls(rng: random.Random, row: dict, non_nullable: tuple[str, ...]) -> dict:
    return {
        name: None if name not in non_nullable and rng.random() < 0.02 else value
        for name, value in row.items()
    }


def _generate_stop_call(rng: random.Random) -> dict:
    seated = rng.choice([19, 43, 57])
    standing = rng.choice([0, 22, 33])
    return {
        "calendar_date": rng.choice(DATES),
        "route": rng.choice(ROUTES),
        "route_variant": rng.choice(VARIANTS),
        "direction": rng.choice(["Inbound", "inbound", "Outbound"]),
        "transit_stop": rng.choice([1, 2, 3, 5_000_000_000]),
        "transit_stop_sequence": rng.choice([1, 2, 3, 4, 10]),
        "suburb": rng.choice(SUBURBS),
        "depot": rng.choice(["North", 'the "old" yard\\', "two\nlines", "#1"]),
        "bus_configuration": rng.choice(["Rigid", "rigid", "Midi"]),
        "seated_capacity": seated,
        "standing_capacity": standing,
        "total_capacity": seated + standing + (rng.random() < 0.05),
        "capacity_bucket": rng.choice(CAPACITY_BUCKETS),
        "dataset": rng.choice(DATASET_NAMES),
    }


def _generate_stop_records(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(900):
        times = {
            name: rng.choice([*CLOCKS, "08:15\n"])
            for name in ("timetable_time", "actual_time")
        }
        trip = {
            "vehicletrip": rng.choice(["V1", "v1 ", "V2", "V3", ""]),
            "time_period": rng.choice(["Day", ""]),
        }
        location = {"latitude": rng.choice([0.0, -40.5, float("nan")])}
        rows.append(
            _inject_nulls(
                rng, _generate_stop_call(rng) | times | trip | location, ("dataset",)
            )
        )
    for i, row in enumerate(rows):
        row["longitude"] = [
            150.01,
            150.015,
            150.03,
            None,
            0.0,
            999.0,
            float("inf"),
            151 + i / 2000,
        ][i % 8]
    int32_max = 2**31 - 1
    extreme_values = {
        "seated_capacity": int32_max,
        "standing_capacity": int32_max,
        "transit_stop_sequence": int32_max,
    }
    hot_key_row = rows[0] | {
        "timetable_time": "08:00",
        "actual_time": "08:02",
        "calendar_date": DATES[0],
    }
    return [
        *rows,
        *rows[:20],
        *[hot_key_row] * 300,
        hot_key_row | extreme_values,
        {"dataset": "only nulls"},
        {"dataset": "only nulls"},
    ]


def _generate_labelled_stops(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(900):
        row = _generate_stop_call(rng)
        row["timetable_time"] = datetime.combine(
            row["calendar_date"], time.fromisoformat(rng.choice(VALID_CLOCKS))
        )
        base_lateness = (
            rng.randint(-3, 4)
            + len(row["route_variant"])
            + row["transit_stop_sequence"]
        )
        row["lateness_minutes"] = float(
            rng.choice([*[base_lateness] * 30, -60, -1, 1, 5, 15, 30, 31, 60])
        )
        if row["dataset"] == "new_year" and rng.random() < 0.3:
            row |= {"route_variant": "unseen", "transit_stop_sequence": 7}
        rows.append(_inject_nulls(rng, row, ("dataset",)))
    rows += rows[:30]
    return [
        row | {"row_id": row_id}
        for row, row_id in zip(rows, rng.sample(range(-(10**12), 10**12), len(rows)))
    ]


def _generate_csv_cell(rng: random.Random, column: str) -> str:
    data_type = schemas.RAW_STOP_RECORDS[column].dataType
    if data_type == schemas.DATE:
        return rng.choice([*DATE_CELLS, *DATE_CELLS[:2] * 6])
    if column.endswith("_time"):
        return rng.choice([*CLOCKS, '""', '"08:15"'])
    if data_type == schemas.TEXT:
        return rng.choice(
            ["007", " Padded ", '"Åby, North"', "back\\slash", "#", "\t", '""', ""]
        )
    return rng.choice(NUMBER_CELLS)


def _generate_stop_csv_lines(rng: random.Random) -> list[dict]:
    lines_by_dataset = {
        "typed": [
            "1,2147483648,1.5,2024-02-29,007,1",
            "-2,3,9223372036854775808,2024-03-01,+00,2024-03-01",
        ]
    }
    for dataset in ("november", "new_year"):
        records = (
            [_generate_csv_cell(rng, name) for name in schemas.RAW_STOP_RECORDS.names]
            for _ in range(200)
        )
        lines = [
            ",".join([*record, "x", "y"][: rng.choice([25, 25, 25, 27, 13, 9])])
            for record in records
        ]
        lines_by_dataset[dataset] = [
            *lines,
            *lines[:5],
            "",
            "   ",
            "\t",
            ",,,",
            "*** page break ***",
            "#note",
        ]
    rows = [
        {
            "file_name": f"{dataset}.csv",
            "dataset": dataset,
            "line_no": line_no,
            "line_text": text,
        }
        for dataset, lines in {**lines_by_dataset, "header only": []}.items()
        for line_no, text in enumerate(
            [",".join(schemas.RAW_STOP_RECORDS.names).upper(), *lines], start=1
        )
    ]
    return [row | {"line_id": line_id} for line_id, row in enumerate(rows)]


def _generate_random_walk(rng: random.Random, length: int) -> list[float]:
    values = [0.0]
    for _ in range(length):
        values.append(
            values[-1]
            if rng.random() < 0.4
            else round(0.6 * values[-1] + rng.gauss(1, 2), 2)
        )
    return values[1:]


def _generate_packed_series(rng: random.Random) -> list[dict]:
    targets = [
        _generate_random_walk(rng, length)
        for length in (0, 1, 11, 12, 13, 14, 48, 71, 72, 96, 97, 108, 109, 200, 400, 30)
    ]
    targets += [
        [0.0] * 120,
        [2.5] * 20,
        _generate_random_walk(rng, 13),
        _generate_random_walk(rng, 150),
    ]
    base_time = datetime(2024, 3, 9, 22)
    rows = [
        {
            "row_id": 10 + i,
            "item_id": f"item {i}",
            "start": str(base_time + timedelta(minutes=30 * (i // 2))),
            "target": t,
        }
        for i, t in enumerate(targets)
    ]
    duplicate_id_rows = [
        row
        | {
            "row_id": 100 + i,
            "start": "2024-01-01 00:00:00",
            "target": _generate_random_walk(rng, 130),
        }
        for i, row in enumerate(rows[:6])
    ]
    edge_case_id_rows = [
        rows[5] | {"row_id": i, "item_id": item}
        for i, item in enumerate(["", "Item 5", "￮", "\U0001f68c"])
    ]
    return [
        row | {"freq": "15min"}
        for row in [*duplicate_id_rows, *rows, *edge_case_id_rows]
    ]


def _generate_series_text(rng: random.Random) -> list[dict]:
    targets = [
        *NUMBER_LIST_STRINGS * 3,
        *(
            str(_generate_random_walk(rng, length))
            for length in (2, 47, 48, 49, 100, 9000)
        ),
    ]
    return [
        {
            "row_id": i,
            "item_id": None if i % 7 == 6 else f"t{i % 20}",
            "start": rng.choice(START_TIME_STRINGS),
            "target": text,
        }
        for i, text in enumerate(targets)
    ]


def _generate_forecast_paths(rng: random.Random) -> list[dict]:
    rows = [
        {
            "item_id": f"item {item}",
            "model": model,
            "path_no": path_no,
            "path_values": _generate_random_walk(rng, 12),
        }
        for item in range(22)
        for model in ("pretrained", "fine_tuned")
        for path_no in range(1, rng.choice([1, 2, 3, 6, 21]))
    ]
    constant_paths = [
        {"item_id": "item 16", "model": "flat", "path_no": n, "path_values": [0.0] * 12}
        for n in (1, 2)
    ]
    return [*rows, *constant_paths, *rows[::7]]


def write_learnable_series(folder: Path, count: int = 1200, seed: int = 11) -> None:
    """Write the edge-case series tables, plus enough series reverting to a common mean to train on."""
    rng = random.Random(seed)
    base_time = datetime(2024, 3, 9, 20)

    def generate_training_series() -> list[dict]:
        starts = [
            str(base_time + timedelta(minutes=15 * rng.randrange(30)))
            for _ in range(count)
        ]
        base_rows = [
            {"row_id": 1000 + i, "item_id": f"walk {i}", "start": start}
            for i, start in enumerate(starts)
        ]
        return [
            row
            | {
                "freq": "15min",
                "target": _generate_random_walk(rng, rng.randrange(10, 200)),
            }
            for row in base_rows
        ]

    serialized_rows = [
        row | {"target": str(row["target"])} for row in generate_training_series()
    ]
    write_table(folder, "series_text", [*_generate_series_text(rng), *serialized_rows])
    write_table(
        folder,
        "packed_series",
        [*_generate_packed_series(rng), *generate_training_series()],
    )


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Write all input tables to the folder."""
    rng = random.Random(seed)
    load_shares = {"packed": 1.0, "aisle in use": 0.85, "seats free": 0.35}
    tables = {
        "stop_records": _generate_stop_records(rng),
        "stop_csv_lines": _generate_stop_csv_lines(rng),
        "labelled_stops": _generate_labelled_stops(rng),
        "packed_series": _generate_packed_series(rng),
        "series_text": _generate_series_text(rng),
        "forecast_paths": _generate_forecast_paths(rng),
        "occupancy_levels": [
            {"capacity_bucket": name, "load_share": share}
            for name, share in load_shares.items()
        ],
        "collection_weeks": [
            {"dataset": "november", "first_date": DATES[1], "last_date": DATES[2]},
            {"dataset": "new_year", "first_date": DATES[4], "last_date": DATES[4]},
            {"dataset": "", "first_date": DATES[1], "last_date": DATES[4]},
        ],
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)
