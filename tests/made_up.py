"""Synthetic test data. All names are fictional and all malformed values are intentional."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from jetstrata.columns import FLIGHT_SCHEMA
from jetstrata.session import create_local_dataframe
from jetstrata.sources.tables import SCHEMAS

HEADER = "FL_DATE,OP_CARRIER,OP_CARRIER_FL_NUM,ORIGIN,DEST,DEP_TIME,DEP_DELAY,AIR_TIME,DISTANCE"
RECORD = "2018-05-01,X1,1,AAA,BBB,600.0,0.0,60.0,400.0"

# Text files for a bronze directory. The 2020 file is misnamed and uses the newer schema.
BRONZE_FILES = {
    "airports.dat": [
        "1,First,Twin,Aland,AAA",
        '2,"Second, Big",Town,Bland,BBB',
        "3,Cut Short",
    ],
    "carriers.csv": ["Code,Description", "X1,Zeta Air", "X1,Zeta Air"],
    "flights/2019.csv": [HEADER, RECORD, RECORD, "unreadable"],
    "flights/20.csv": [
        HEADER.replace("OP_CARRIER,", "OP_UNIQUE_CARRIER,") + ",",
        RECORD.replace("2018", "2020") + ",",
    ],
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The last two values sort differently by code point than by UTF-16 code unit.
_AIRPORTS = (
    ["HUB"] * 8 + ["AAA", "BBB", "CCC"] * 3 + ["hub", "\\N", "SIA", "1 A", "Ａ", "😀"]
)
_CARRIERS = ["X1"] * 8 + ["07"] * 4 + ["1E3", " X1", "NULL", 'A"B', "C,D", "ZZ"]
_CARRIER_LIST = [
    *(
        ("X1", "Zeta Air"),
        ("X1", "Zeta Air"),
        ("X1", "Alpha, Inc."),
        ("07", " Padded "),
    ),
    *(
        ("NULL", "NULL"),
        ('A"B', 'The "Quoted"\\'),
        ("C,D", "Two\nLines"),
        ("#1", "Hash"),
    ),
    *(("1E3", ""), ("", "No Code"), (None, None), ("7", "Seven")),
]
_DAYS = [
    *(f"{year}-12-{day}" for year in (2009, 2018, 2019) for day in (29, 30, 31, 31)),
    *(
        "2009-01-05",
        "2009-01-06",
        "2010-01-01",
        "2012-02-29",
        "2013-03-10",
        "2019-01-01",
    ),
]
_CLOCKS = [
    "5.0",
    "130.0",
    "230.0",
    "600.0",
    "601.0",
    "700.0",
    "830",
    "2300.0",
    "2301.0",
    "2359.0",
]
_EDGE_CASE_NUMBERS = [
    "5.9",
    "+7",
    " 7 ",
    "5.",
    ".5",
    "1e3",
    "NaN",
    "2147483647",
    "-2147483648",
    "9" * 12,
]
_EDGE_CASE_VALUES = {
    "fl_date": [
        *("2014", "2014-3", "2014-3-9", " 2014-03-09 ", "2014-03-09T1"),
        *("2014-02-30", "3/9/14"),
    ],
    "cancellation_code": [",A", '"', '",', "\nB", "C\r\n"],
    "dep_time": [
        "2400.0",
        "2400",
        "24005",
        "945.5",
        "10.05",
        ".0",
        "12:30",
        "1260",
        " 7.0",
    ],
}


def make_raw_flight(**overrides) -> dict:
    """Build a valid raw row for either schema or the feed. It cleans to `make_clean_flight()`."""
    row = {
        "source_file": "2018.csv",
        "fl_date": "2018-05-01",
        "op_carrier": "X1",
        "op_carrier_fl_num": "1",
        "origin": "AAA",
        "dest": "BBB",
        "dep_time": "600.0",
        "dep_delay": "0.0",
        "air_time": "60.0",
        "distance": "400.0",
    } | overrides
    return row | {"op_unique_carrier": row["op_carrier"]}


def make_raw_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the given source table."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), SCHEMAS[table_name])


def make_clean_flight(
    day="2018-05-01",
    carrier="X1",
    number=1,
    route="AAA BBB",
    clock="06:00",
    delay=0,
    air=60,
    miles=400,
) -> tuple:
    """Build a cleaned flight row."""
    return (
        date.fromisoformat(day),
        carrier,
        number,
        *route.split(),
        clock,
        delay,
        air,
        miles,
    )


def flights(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of cleaned flights with the silver schema."""
    return create_local_dataframe(spark, rows, FLIGHT_SCHEMA)


def write_source_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every source table to `output_dir` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def csv_line(fields: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Format `fields` as a CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def write_text_files(output_dir: Path, files: dict[str, list[str]]) -> str:
    """Write text files under `output_dir` from a mapping of relative path to lines."""
    for name, lines in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)


def to_mojibake(text: str) -> str:
    """Corrupt `text` by decoding its UTF-8 bytes as Latin-1."""
    return text.encode().decode("latin-1")


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate source tables from low-cardinality values so every tie and boundary case occurs."""
    rng = random.Random(seed)
    # There are no rows for 2011, and 2019 has rows in both schemas.
    wide_files = [f"{year}.csv" for year in (2009, 2010, 2013, 2014, 2018, 2019, 2008)]
    wide_rows = [
        _generate_raw_flight(rng, source_file=rng.choice(wide_files))
        for _ in range(900)
    ]
    wide_rows += [wide_rows[0]] * 450 + [
        {"source_file": "2012.csv"},
        make_raw_flight(origin="two\nlines"),
    ]
    narrow_rows = [
        _generate_raw_flight(rng, source_file=rng.choice(["2019.csv", "20.csv"]))
        for _ in range(400)
    ]
    files, lines = _generate_csv_tables(rng)
    airports, airport_lines = _make_airport_tables()
    return {
        "flights_wide": wide_rows,
        "flights_narrow": narrow_rows,
        "flight_files": files,
        "flight_lines": lines,
        "resent_files": files,
        "resent_lines": lines[::2],
        "flight_feed": _generate_feed_messages(rng, narrow_rows),
        "carriers_raw": [
            {"code": code, "description": name} for code, name in _CARRIER_LIST
        ],
        "airports_raw": airports,
        "airport_lines": airport_lines,
    }


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    fields = map(str.split, SCHEMAS[table_name].split(","))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in fields)
    return pa.Table.from_pylist(rows, schema)


def _generate_raw_flight(rng: random.Random, **overrides) -> dict:
    choices = {
        "fl_date": _DAYS,
        "op_carrier": _CARRIERS,
        "op_carrier_fl_num": ["1", "1", "2"],
        "origin": _AIRPORTS,
        "dest": _AIRPORTS,
        "crs_dep_time": _CLOCKS,
        "dep_time": _CLOCKS,
        "dep_delay": [
            "-10.0",
            "0.0",
            "0",
            "14.0",
            "15.0",
            "30.00",
            "60.0",
            "180.0",
            "1500.0",
        ],
        "air_time": ["30.0", "60.0", "60.0", "61.0", "0.0", "-5.0", "900.0"],
        "distance": ["100.0", "400.0", "400.0", "900.0", "0.0"],
        "cancelled": ["0.0", "0.0", "1.0", "1"],
        "cancellation_code": ["A", "B", "C", "D", "a"],
        "diverted": ["0.0", "0.0", "1.00"],
        "arr_delay": ["-3.0", "20.0", "90.0"],
        "crs_elapsed_time": ["30.0", "60.0"],
        "weather_delay": ["0.0", "-1.0", "25.0"],
        "late_aircraft_delay": ["0.0", "40.0"],
    }

    def sample_value(column: str) -> str | None:
        edge_cases = [None, "", *_EDGE_CASE_VALUES.get(column, _EDGE_CASE_NUMBERS)]
        return rng.choice(edge_cases if rng.random() < 0.04 else choices[column])

    return make_raw_flight(
        **{column: sample_value(column) for column in choices} | overrides
    )


def _generate_feed_messages(
    rng: random.Random, existing_flights: list[dict]
) -> list[dict]:
    key_columns = ("fl_date", "op_carrier", "op_carrier_fl_num", "origin", "dest")
    messages = []
    for message_id in rng.sample(range(-100, 1000), 300):
        target_flight = rng.choice(existing_flights[:40])
        key_values = (
            {name: target_flight[name] for name in key_columns}
            if rng.random() < 0.5
            else {}
        )
        sent_at = datetime(2019, 12, 31, 23) + timedelta(
            seconds=rng.choice([0, 899, 900, 3600])
        )
        messages.append(
            _generate_raw_flight(
                rng, message_id=message_id, sent_at=sent_at, **key_values
            )
        )
    deliveries = messages + messages[:50] + [messages[1]] * 175
    return rng.sample(deliveries, len(deliveries))


def _generate_csv_tables(rng: random.Random) -> tuple[list[dict], list[dict]]:
    columns = HEADER.split(",")
    headers = {
        "2009.csv": HEADER,
        "2013.csv": ",".join(reversed(columns)),
        "20.csv": HEADER.replace("OP_CARRIER,", "OP_UNIQUE_CARRIER,") + ",",
        "2009.CSV": csv_line(columns, csv.QUOTE_ALL),
        "both carriers [1]+.csv": f"OP_UNIQUE_CARRIER,{HEADER}",
        "_twice%20.csv": f"{HEADER},DEST",
        "../short:é.csv": ",".join(columns[:5]),
        "lower.csv": HEADER.lower(),
    }
    lines = [("unlisted.csv", RECORD)]
    for file_name, header in headers.items():
        for _ in range(25):
            flight = _generate_raw_flight(
                rng, op_carrier=rng.choice(["X1", "07", "C,D", "\\N"])
            )
            fields = [
                flight.get(column.strip('"').lower()) for column in header.split(",")
            ]
            line = csv_line(fields)
            semicolon_line = line.replace(",", ";").replace('"', "")
            malformed_lines = [csv_line(fields[:4]), f"{line},{line}", semicolon_line]
            variants = [
                csv_line(fields, csv.QUOTE_ALL),
                "",
                "  ",
                header,
                *malformed_lines,
            ]
            lines += [(file_name, line), (file_name, rng.choice(variants))]
    ids = rng.sample(range(-(10**12), 10**12), len(lines))
    return (
        [
            {"file_name": n, "header_line": h}
            for n, h in (headers | {"2021.csv": HEADER}).items()
        ],
        [
            {"line_id": i, "file_name": n, "line_text": text}
            for i, (n, text) in zip(ids, lines)
        ],
    )


def _make_airport_tables() -> tuple[list[dict], list[dict]]:
    existing_rows = [
        (1, "Hub Field", "Twin", "Aland", "HUB", None, 10.0, 20.0),
        (1, "Hub Field", "Twin", "Aland", "HUB", None, 10.0, 20.0),
        (2, "Hub Annex", "Zed", "Zland", "HUB", None, 10.0, -20.0),
        (3, "First, Field", "Twin", "Aland", "AAA", "\\N", 95.0, 0.0),
        (4, " Second ", "Twin", "Bland", "BBB", "", -33.5, 151.25),
        (5, "Unknown", "\\N", "\\N", "\\N", None, float("nan"), 0.0),
        (6, to_mojibake("Plácido de Castro"), "Acre", "Bland", "CCC", None, 0.0, 180.0),
        (
            7,
            to_mojibake(to_mojibake("São João")),
            to_mojibake("東京"),
            "Cland",
            "SIA",
            None,
            1.0,
            1.0,
        ),
        (8, "Caf�", "Café", "", "EEE", None, None, None),
        (9, "Closed Field", "Gone", "Aland", "OLD", None, 0.0, 0.0),
        (None,) * 8,
    ]
    incoming_lines = [
        "  ",
        '1,"Hub Field","Twin","Aland","HUB",\\N,10.0,20.0,5,-3,"E","Aland/Zone"',
        '1,"Hub Field","Twin","Aland","HUB",\\N,10.0,20.0,5,-3,"E","Aland/Zone"',
        '3000000000,"First, Renamed","Twin","Aland","AAA","",1e1,-.5,+7,5.5,"E","Z",extra',
        "",
        '5,"New Field"," New ","Nland","NEW","\\N",NaN,1e999,3000000000,\\N',
        '6,"Cut Short","Twin"',
    ]
    return (
        [
            {f"_c{position}": value for position, value in enumerate(row)}
            for row in existing_rows
        ],
        [
            {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate(incoming_lines)
        ][::-1],
    )
