"""Test data builders. All trips, paths and deliberately corrupted values are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MONDAY = datetime(2023, 3, 6)
CAP_BYTES = 1000 * 1024 * 1024

_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")
_NANOS = pa.timestamp("ns")
_TEXT = pa.string()


def _trip_schema(zone_type, fare, prefix):
    return [
        ("PULocationID", zone_type),
        ("DOLocationID", zone_type),
        (fare, _DOUBLE),
        (f"{prefix}pickup_datetime", _TIME),
        (f"{prefix}dropoff_datetime", _TIME),
    ]


TRIP_SCHEMAS = {
    "yellow": _trip_schema(_INT, "fare_amount", "tpep_"),
    "green": _trip_schema(_LONG, "fare_amount", "lpep_"),
    "fhvhv": _trip_schema(_LONG, "base_passenger_fare", ""),
    "fhv": _trip_schema(_DOUBLE, "trip_miles", ""),
    "legacy": [
        ("pulocationid", _DOUBLE),
        ("dolocationid", _TEXT),
        ("fare_amount", _TEXT),
        ("pickup_datetime", _TEXT),
        ("tpep_dropoff_datetime", _TEXT),
        ("tpep_pickup_datetime", _TIME),
    ],
}

_TABLE_SCHEMAS = {
    **{
        f"{name}_trips": [("file_path", _TEXT), *columns]
        for name, columns in TRIP_SCHEMAS.items()
    },
    "raw_files": [("file_path", _TEXT), ("size_bytes", _LONG), ("modified_at", _TIME)],
    "processed_files": [
        ("file_path", _TEXT),
        ("size_bytes", _LONG),
        ("batch_id", _LONG),
        ("processed_at", _TIME),
    ],
    "download_runs": [
        ("run_id", _LONG),
        ("req_year", _TEXT),
        ("req_month", _TEXT),
        ("started_at", _TIME),
        ("staged", pa.list_(pa.struct([("file_name", _TEXT), ("size_bytes", _LONG)]))),
    ],
    "zone_weights": [
        ("profile_id", _LONG),
        ("kind", _TEXT),
        ("zone_id", _LONG),
        ("weight", _DOUBLE),
    ],
    "point_vertices": [
        ("point_id", _LONG),
        ("personalization", _DOUBLE),
        ("nstart", _DOUBLE),
        ("dangling", _DOUBLE),
    ],
    "point_edges": [
        ("src", _LONG),
        ("dst", _LONG),
        ("weight", _LONG),
        ("time_cluster", _INT),
    ],
}


def make_trip(src=1, dst=2, hour=12.0, fare=10.0):
    """Build a row for a ten-minute trip starting at the given hour of the week."""
    pickup = MONDAY + timedelta(hours=hour)
    return (src, dst, fare, pickup, pickup + timedelta(minutes=10))


def write_parquet(path, columns, rows):
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_raw_file(folder, name, trips, schema_name="yellow"):
    """Write a raw file atomically, as an upstream producer is expected to."""
    temp_path = Path(folder) / ".arriving"
    write_parquet(temp_path, TRIP_SCHEMAS[schema_name], trips)
    return temp_path.rename(temp_path.with_name(name))


def write_corrupt_row_group(path, trips):
    """Write a file with a valid footer and a corrupt second row group. Return the intact bytes."""
    schema = pa.schema(TRIP_SCHEMAS["yellow"])
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in trips], schema
    )
    pq.write_table(table, path, row_group_size=len(trips) // 2, use_dictionary=False)
    original_bytes = path.read_bytes()
    row_group = pq.read_metadata(path).row_group(1)
    offset = row_group.column(0).data_page_offset
    size = row_group.column(0).total_compressed_size
    path.write_bytes(
        original_bytes[:offset] + bytes(size) + original_bytes[offset + size :]
    )
    return original_bytes


def write_schema_drift_files(folder):
    """Write valid files with schema drift and unusual names, plus some invalid files.

    Returns the expected ingestion status for each file name.
    """
    yellow_schema = TRIP_SCHEMAS["yellow"]
    write_raw_file(folder, "_b.parquet", [make_trip(1)])
    write_parquet(
        folder / "double zones.parquet",
        _trip_schema(_DOUBLE, "fare_amount", ""),
        [make_trip(2.0)],
    )
    two_fare_schema = [*yellow_schema, ("base_passenger_fare", _DOUBLE)]
    write_parquet(
        folder / "fares.parquet",
        two_fare_schema,
        [(*make_trip(3), 7.0), (*make_trip(30), None)],
    )
    write_parquet(
        folder / "logged.parquet",
        [*yellow_schema, ("at", _NANOS)],
        [(*make_trip(4), MONDAY)],
    )
    nanos_schema = [
        (name, _NANOS if dtype == _TIME else dtype) for name, dtype in yellow_schema
    ]
    write_parquet(folder / "nanos.parquet", nanos_schema, [make_trip(5)])
    loaded_statuses = dict.fromkeys((path.name for path in folder.iterdir()), "loaded")
    write_raw_file(folder, "no fare.parquet", [make_trip(6.0, 6.0)], "fhv")
    (folder / "empty.parquet").touch()
    write_corrupt_row_group(folder / "zeroed [1] %20.parquet", [make_trip(7)] * 40)
    unreadable_statuses = dict.fromkeys(
        ["empty.parquet", "zeroed [1] %20.parquet"], "unreadable"
    )
    return loaded_statuses | unreadable_statuses | {"no fare.parquet": "refused"}


def write_dataset(folder, tables):
    """Write every table of a dataset. Tables missing from ``tables`` are written empty."""
    for name, columns in _TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", columns, tables.get(name, []))
    return str(folder)


_FILE_SIZES = {
    "/raw/yellow_tripdata_2023-01.parquet": 400,
    "/raw/green_tripdata_2023-02.parquet": 999,
    "/raw/fhvhv_tripdata_2023-03.parquet": CAP_BYTES - 1000,
    "/raw/fhvhv_tripdata_2023-04.parquet": 1000,
    "/old/fhvhv_tripdata_2023-04.parquet": 5,
    "/raw/green_tripdata_2019-12.parquet": CAP_BYTES + 1,
    "/raw/green_tripdata_2018-01.parquet\n": 5000,
    "/raw/x_tripdata_2023-13_tripdata_2022-077_tripdata_2021-01.parquet": 0,
    "/raw/.hidden.parquet": 7,
    "/raw/_underscore.parquet": 7,
    "/raw/UPPER.PARQUET": 7,
    '/raw/a "b" [c] {d}*?:%20\\.parquet': 7,
    "/raw/￮.parquet": CAP_BYTES // 2,
    "/raw/\U0001f695.parquet": CAP_BYTES // 2,
    "no_folder.parquet": 7,
    "": 7,
}
_ZONES = [1, 2, 3, 77, 77, 77, 263, 264, 0, -5, 2**31 - 1]


def make_edge_case_tables():
    """Build rows for every table, covering nulls, duplicates, ties, hot keys and unusual names."""
    rng = random.Random(7)
    return {
        **_make_trip_tables(rng),
        **_make_file_tables(),
        "legacy_trips": _make_legacy_rows(),
        "download_runs": _make_download_runs(),
        "zone_weights": _make_zone_weights(rng),
        **_make_point_tables(rng),
    }


def _make_trip_tables(rng):
    paths = [*_FILE_SIZES, "/raw/unlisted.parquet"]
    edge_case_timestamps = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 11, 5, 1, 30),
        datetime(2023, 3, 19, 23, 59, 59, 999999),
        datetime(2023, 3, 14),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(1500, 1, 1, 6),
        datetime(9999, 12, 25),
    ]

    def make_random_row():
        typical_pickup = MONDAY + timedelta(seconds=rng.uniform(0, 70 * 86400))
        pickup = (
            rng.choice(edge_case_timestamps) if rng.random() < 0.2 else typical_pickup
        )
        fare = rng.choice(
            [0.0, -0.0, -3.5, math.inf, -math.inf, math.nan, *[rng.random()] * 12]
        )
        dropoff = pickup + timedelta(seconds=rng.uniform(-600, 90000))
        values = [rng.choice(_ZONES), rng.choice([*_ZONES, 200]), fare, pickup, dropoff]
        return (
            rng.choice(paths),
            *(None if rng.random() < 0.03 else value for value in values),
        )

    hot_key_rows = [
        (rng.choice(paths[:3]), *make_trip(77, 77, 100.5)) for _ in range(40)
    ]
    zero_fare_rows = [(paths[2], *make_trip(fare=zero)) for zero in (0.0, -0.0)]
    float_zone_ids = [2.9, -2.9, math.nan, math.inf, 2.0**63, -(2.0**63), 3e19, None]
    return {
        "yellow_trips": [make_random_row() for _ in range(80)]
        + hot_key_rows
        + zero_fare_rows,
        "green_trips": [(paths[1], *make_trip(5, 2**40, 24.0))] * 2,
        "fhvhv_trips": [make_random_row() for _ in range(80)] + hot_key_rows,
        "fhv_trips": [(paths[0], *make_trip(zone, 4.0)) for zone in float_zone_ids],
    }


def _make_legacy_rows():
    valid_row = [7.0, "8", "9.5", "2021-07-01 10:00:00", "2021-07-01 10:20:00", MONDAY]
    timestamp_strings = [
        *(
            " 2021-03-14T02:30:59 ",
            "2021-11-31 00:00:00",
            "2021-07-01 24:00:00",
            "2021-07-01",
        ),
        *("2021-7-1 1:00:00", "2021-07-01 10:00:00.5", "2021-07-01 10:00:00Z", None),
        *(
            "2021-07-01 23:59:60",
            "0000-01-01 00:00:00",
            "2020-02-29 00:00:00",
            "07/01/2021 10:00",
        ),
    ]
    invalid_fares = ["$12.50", "12,50", "NaN", "Infinity", "1e999", "1d", ".", "0x1"]
    values_by_column = [
        [2.9, -0.5, math.nan, math.inf, 2.0**63, None],
        [
            " +12 ",
            "-3",
            "007",
            "1.0",
            "1e2",
            "",
            "N/A",
            "9" * 22,
            "\t5",
            "5\n",
            "٣",
            "1_0",
            None,
        ],
        [".5", "5.", "-1E+2", " 3 ", *invalid_fares],
        timestamp_strings,
        timestamp_strings,
    ]
    return [
        (
            f"/backfill/{col_index % 2}.tmp",
            *valid_row[:col_index],
            value,
            *valid_row[col_index + 1 :],
        )
        for col_index, values in enumerate(values_by_column)
        for value in values
    ]


def _make_file_tables():
    paths = list(_FILE_SIZES)
    gap_seconds = [0, 0, *[5] * 8, 60, 59.999999, 60, *[1] * 19, 600]
    processed_times = [
        datetime(2023, 3, 12, 1, 59) + timedelta(seconds=sum(gap_seconds[: i + 1]))
        for i in range(33)
    ]
    return {
        "raw_files": [
            *((path, size, MONDAY) for path, size in _FILE_SIZES.items()),
            ("/raw/no_rows.parquet", 1, MONDAY),
        ],
        "processed_files": [
            *(
                (f"/raw/gone-{i % 30}.parquet", 1, 40 - i, ts)
                for i, ts in enumerate(processed_times)
            ),
            *[(paths[0], 400, 40, processed_times[0] - timedelta(days=1))] * 3,
            (paths[0], 300, 41, None),
            (paths[1], 5, None, MONDAY),
            (paths[8], None, None, None),
            ('/raw/"quoted"\\\n .parquet', None, None, None),
            ("/raw/yellow_tripdata_2001-05.parquet", None, None, None),
        ],
    }


def _make_download_runs():
    name = "yellow_tripdata_2023-01.parquet"
    return [
        (
            1,
            "2023",
            None,
            MONDAY,
            [(name, 5), (name, 1000), (name, None), None, (None, 4000)],
        ),
        (
            2,
            "2023",
            "01",
            MONDAY,
            [(name, 999), (name.upper(), 4000), (f"{name} ", 4000)],
        ),
        (3, "2023", "01", MONDAY - timedelta(days=1), [(name, None)]),
        (4, "23", "1", MONDAY, [("green_tripdata_23-1.parquet", 2000)]),
        (5, "", "", MONDAY, []),
        (6, "2O23", None, MONDAY, None),
    ]


def _make_zone_weights(rng):
    zones = sorted({*range(1, 264), *_ZONES, 2**40})
    weights_by_profile = {
        1: {zone: rng.random() for zone in [*zones, 5000]},
        2: {zone: float(zone == 77) for zone in zones},
        3: {**dict.fromkeys(zones, 0.0), 5000: 1.0},
        4: {**dict.fromkeys(zones, 1.0), 1: None, 2: math.nan, 3: math.inf, 264: -1.0},
        5: {5000: 1.0},
    }
    return [
        (profile_id, kind, zone, weight)
        for profile_id, weights in weights_by_profile.items()
        for kind in ("personalization", "nstart", "dangling", "Dangling")
        for zone, weight in weights.items()
    ]


def _make_point_tables(rng):
    point_ids = [2**60 + i for i in range(70)]
    weights = [None, math.nan, math.inf, -1.0, 0.0, 1.0, 2.5, 7.0]

    def sample_endpoint():
        return rng.choice(
            [point_ids[0], rng.choice(point_ids), rng.choice([*point_ids, None, -1, 0])]
        )

    edges = [
        (
            sample_endpoint(),
            sample_endpoint(),
            rng.choice([None, -4, 0, 1, 3, 50]),
            rng.choice([None, -1, 0, 0, 9]),
        )
        for _ in range(900)
    ]
    return {
        "point_vertices": [
            (
                point_id,
                rng.choice(weights),
                rng.choice(weights),
                rng.choice(weights[:5]),
            )
            for point_id in [*point_ids[:60], 12345]
        ],
        "point_edges": [*edges, *edges[:50], (77, 78, 0, 5)],
    }
