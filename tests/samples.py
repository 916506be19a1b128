"""Builders for small test datasets. All tickets, names and invalid values are synthetic."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from kerbflow.operators.cleaning import clean
from kerbflow.operators.scoring import score
from kerbflow.settings import DAY_NAMES
from kerbflow.sources.schemas import INPUT_SCHEMAS, TICKET_SCHEMA, UPLOADS_SCHEMA

START = datetime(2026, 1, 5, tzinfo=UTC)
HEADER = ",".join(TICKET_SCHEMA)
SCHEMAS = {**INPUT_SCHEMAS, "violations": {**UPLOADS_SCHEMA, "remarks": "string"}}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def timestamp_at(hours):
    """Return the ISO timestamp string for the given number of hours after `START`."""
    return (START + timedelta(hours=hours)).isoformat(" ", "seconds")


def make_ticket(**overrides):
    return {
        "ticket_id": 1,
        "created_datetime": timestamp_at(0),
        "latitude": 15.2,
        "longitude": 74.3,
        "junction_name": "A",
        "vehicle_type": "CAR",
        "violation_type": "['NO PARKING']",
        "offence_code": "[401]",
        "police_station": "North",
        "center_code": "C1",
        "data_sent_to_scita": "True",
        "hour_ist": 12,
        "weekday_num": 0,
        "month": 1,
        "day_of_week": "Monday",
        "weekend": 0,
        "peak_hour": 0,
        **overrides,
    }


def make_tickets(row_overrides, first_id=0):
    """Build one upload row per dictionary of overrides, with sequential IDs starting at `first_id`."""
    return [
        make_ticket(**{"row_id": n, "ticket_id": n, **overrides})
        for n, overrides in enumerate(row_overrides, first_id)
    ]


def make_review(review_id, ticket_id, hours, outcome):
    reviewed_at = None if hours is None else START + timedelta(hours=hours)
    return {
        "review_id": review_id,
        "ticket_id": ticket_id,
        "reviewed_at": reviewed_at,
        "outcome": outcome,
    }


def make_export_line(columns=tuple(TICKET_SCHEMA), **overrides):
    """Build a CSV line without quoting or escaping its fields."""
    ticket = make_ticket(**overrides)
    return ",".join(
        "" if ticket[name] is None else str(ticket[name]) for name in columns
    )


def make_export_rows(lines_by_file, first_id=0):
    file_lines = [
        (name, line) for name, lines in lines_by_file.items() for line in lines
    ]
    return [
        {"line_id": n, "file_name": name, "line": line}
        for n, (name, line) in enumerate(file_lines, first_id)
    ]


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in SCHEMAS[table_name].items()
            }
        ),
    )


def make_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_raw_df(spark, row_overrides):
    return make_df(spark, "violations", make_tickets(row_overrides))


def make_scored_df(spark, row_overrides):
    return score(clean(make_raw_df(spark, row_overrides)))


def values(df, column, order_by="row_id"):
    return [row[0] for row in df.orderBy(order_by).select(column).collect()]


def collect_as_dict(df, key_col, value_col):
    return dict(df.select(key_col, value_col).collect())


def write_tables(output_dir, **rows_by_table):
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def generate_town_tickets(num_tickets, days=100, seed=7):
    """Generate ticket overrides with a third of rows at one junction, an evening peak and station-dependent labels."""
    rng = np.random.default_rng(seed)
    row_overrides = []
    for _ in range(num_tickets):
        junction = int(rng.choice([0, 1, rng.integers(2, 40)], p=[0.34, 0.26, 0.4]))
        hour = int(rng.integers(17, 21) if rng.random() < 0.7 else rng.integers(24))
        local_time = START + timedelta(
            days=int(rng.integers(days)), hours=hour, minutes=int(rng.integers(60))
        )
        station = junction % 2 if rng.random() < 0.9 else 2
        row_overrides.append(
            {
                "created_datetime": (local_time - timedelta(minutes=330)).isoformat(
                    " "
                ),
                "received_at": local_time + timedelta(hours=float(rng.exponential(15))),
                "junction_name": f"J{junction:02d}",
                "latitude": 15.2 + 0.0041 * (junction % 7) + rng.normal(0, 0.0004),
                "longitude": 74.3 + 0.0053 * (junction // 7) + rng.normal(0, 0.0004),
                "vehicle_type": str(
                    rng.choice(["CAR", "SCOOTER", "BUS", "VAN"], p=[0.5, 0.3, 0.1, 0.1])
                ),
                "violation_type": str(
                    rng.choice(
                        [
                            "['NO PARKING']",
                            "['PARKING IN A MAIN ROAD']",
                            "['PARKING NEAR ROAD CROSSING']",
                        ]
                    )
                ),
                "police_station": f"S{station}",
                "data_sent_to_scita": str(
                    local_time.month != 4 and rng.random() < (0.95, 0.5, 0.2)[station]
                ),
                "hour_ist": hour,
                "weekday_num": local_time.weekday(),
                "month": local_time.month,
                "day_of_week": DAY_NAMES[local_time.weekday()],
                "weekend": int(local_time.weekday() >= 5),
                "peak_hour": int(17 <= hour <= 20),
            }
        )
    return row_overrides


# Synthetic null, malformed and edge-case values to inject into each column.
_DIRTY_VALUES = {
    "ticket_id": [None, 5, 5, 6],
    "created_datetime": [
        None,
        "",
        "junk",
        "2026-02-30 10:00:00",
        "\t2026-01-06T01:02:03.5Z",
        "2026-01-04 23:00:00-03:30",
    ],
    "latitude": [None, float("nan"), 999.0],
    "longitude": [None, float("inf"), -181.0],
    "junction_name": [
        None,
        "No Junction",
        "no junction",
        "",
        " J00",
        "nan",
        'Say "hi", \\',
        "two\r\nlines",
        "ಮಾರ್ಗ",
    ],
    "vehicle_type": [None, "", " tanker\xa0", "cycle"],
    "violation_type": [
        None,
        "[]",
        "parking near junction",
        "['A, B', \"it's\"]",
        "['CUT OFF, MAIN ROAD",
    ],
    "offence_code": [None, "[]", "[401,402]", "['401', '402']", "[4"],
    "police_station": [None, "s0"],
    "center_code": [None, "__NA__"],
    "data_sent_to_scita": [None, "1", "0", "yes", " True"],
    "hour_ist": [None, 24, -1],
    "weekday_num": [None, 9],
    "month": [None, 4, 3],
    "day_of_week": [None, "Mon"],
    "weekend": [None, 2],
    "peak_hour": [None],
}


def write_dirty_tables(output_dir):
    """Write synthetic tickets with injected data quality issues, along with matching auxiliary tables."""
    rng = np.random.default_rng(11)
    row_overrides = generate_town_tickets(2600)
    for overrides in row_overrides:
        for column, dirty_values in _DIRTY_VALUES.items():
            if rng.random() < 0.08:
                overrides[column] = dirty_values[rng.integers(len(dirty_values))]
    row_overrides += [
        {"junction_name": "Undated", "created_datetime": None},
        {"junction_name": "Unlocated", "latitude": None, "longitude": None},
        {
            "junction_name": "No fix",
            "latitude": 0.0,
            "longitude": 0.0,
            "police_station": None,
        },
        {"junction_name": "Twin 1", "latitude": 16.0},
        {"junction_name": "Twin 2", "latitude": 16.0},
    ]
    rows = [
        row | {"row_id": (row["row_id"] - 900) * 977}
        for row in make_tickets(row_overrides)
    ]
    sorted_columns = sorted(TICKET_SCHEMA)
    lines_by_file = {
        "a.csv": [
            HEADER,
            make_export_line(ticket_id=5),
            make_export_line(ticket_id=None),
            "",
            HEADER,
            '1,"open',
        ],
        "b.csv": [
            "\ufeff" + ",".join(sorted_columns),
            *(make_export_line(sorted_columns, ticket_id=n) for n in (5, 9000, "7.0")),
        ],
        "c.csv": ["ticket_id,latitude", "8,15.2"],
    }
    outcomes = ["True", "0", "1", "yes", None]
    reviews = [
        make_review(
            review_id=n,
            ticket_id=[None, 5, 99999, n, n // 2][n % 5],
            hours=None if n % 11 == 0 else 400 * (n % 7),
            outcome=outcomes[n % 4 + n % 3 // 2],
        )
        for n in range(120)
    ]
    scenario_values = [
        ("J00", 0.5),
        ("J00", 0.5),
        ("No Junction", 1.0),
        (None, 0.1),
        ("j00", 0.2),
        ("Undated", 0.0),
    ]
    scenario_values += [
        ("J01", fraction) for fraction in (None, 25.0, -0.1, float("nan"))
    ]
    filter_values = [
        (None, None, None, None),
        ([], 6, 18, "Weekday"),
        (["CAR", "CAR", None, "bus"], 17, None, "Weekend"),
        ([None], 0, 23, "All"),
        (["", "UNKNOWN"], -5, 30, "weekend"),
        (["VAN"], 20, 3, "All"),
    ]
    shift_values = [
        ("day", "Monday", "Early", "05:00–13:00", 3, 2, False),
        ("day", "Monday", "Early", "05:00–13:00", 3, 2, False),
        ("day", "Sunday", "Early", "05:00–13:00", 1, 0, True),
        ("gala", "Someday", "Late", "21:00–05:00", 9, 5000, True),
        ("gala", "Friday", "Late", "21:00–05:00", 2, -1, False),
    ]

    def make_rows_with_ids(table_name, row_values):
        return [
            dict(zip(SCHEMAS[table_name], (n, *row)))
            for n, row in enumerate(row_values)
        ]

    return write_tables(
        output_dir,
        violations=rows,
        export_lines=make_export_rows(lines_by_file),
        ticket_reviews=reviews + reviews[:30],
        restriction_scenarios=make_rows_with_ids(
            "restriction_scenarios", scenario_values
        ),
        saved_filters=make_rows_with_ids("saved_filters", filter_values),
        shift_templates=make_rows_with_ids("shift_templates", shift_values),
    )
