"""A small test dataset in which almost every row is an edge case.

All data is synthetic, including the deliberately malformed lines and messages. A third of the
flights and pickups are duplicates of a single row, and each table is a directory of two files.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyhail.plans.dataset import TABLES
from skyhail.schemas import EDGE_COLUMN_MAPPING
from tests.building import CENTERS, NOON, make_flight, make_flight_json, make_message

CHAIN_AIRPORTS = [f"QR{number:02}" for number in range(7)]
AIRPORTS = [
    "QALD",
    "QBRE",
    "QCOR",
    "QDUN",
    "QFEN",
    "QLUM",
    "QVEN",
    "QWIS",
    "QISO",
    *CHAIN_AIRPORTS,
]
ROUTES = [
    *(route.split(">") for route in """
        QLUM>QCOR QLUM>QCOR QLUM>QCOR QCOR>QVEN QCOR>QVEN QCOR>QVEN QLUM>QALD QALD>QVEN QLUM>QLUM
        QALD>QBRE QBRE>QALD QBRE>QCOR QCOR>QALD QCOR>QLUM QCOR>QCOR QVEN>QWIS QVEN>QVEN QBRE>QFEN
        QFEN>QDUN QFEN>QALD QR06>QLUM""".split()),
    *zip(CHAIN_AIRPORTS, CHAIN_AIRPORTS[1:], strict=False),
]
EDGE_CASE_CODES = [
    None,
    "",
    "qald",
    "QALD ",
    "007",
    "a/b=c%",
    "__OTHER__",
    "Qü",
    "￮",
    "🛫",
    "Q" * 300,
]
DELAYS = [0.0, 0.0, 1.0, 39.5, 40.0, 40.5, 55.0, 90.0, 1440.0, -3.0]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
BASES = ["D41385", "D41385", "D41170", "d41170", "D41170 ", "", "é", "é"]

MALFORMED_JSON_LINES = [
    "",
    " \t",
    "null",
    "7",
    '"text"',
    "not json",
    "[]",
    f"[{make_flight_json()}]",
    make_flight_json()[:-1],
    make_flight_json()[:60],
    make_flight_json() + " and more",
    make_flight_json() + make_flight_json(),
    "{'_id': 'single quotes'}",
    "{}",
    f"  {make_flight_json(_id='padded')} ",
    make_flight_json(_id=" "),
    make_flight_json(
        _id="mistyped", month="March", crsdephour=9.5, crsdeptime=2**31, depdelay="late"
    ),
    make_flight_json(
        _id="nested", dist=[1], arrdelay={"minutes": 3}, gate={"origin": "QDUN"}
    ),
    make_flight_json(_id='escaped "\\\n', depdelay=41, ORIGIN="QDUN", remark=None),
]
MALFORMED_PICKUP_LINES = [
    "",
    ",,,,",
    "2031-03-01 12:00:00,10.0",
    "2031-03-01 12:00:00,10.0,20.0,D41170",
    "2031-03-01 12:00:00,10.0,20.0,D41170,",
    "2031-03-01 12:00:00,n/a,20.0,D41170,5",
    "2031-03-01 12:00:00,NaN,20.0,D41170,5",
    "2031-03-01 12:00:00,10.0,1e999,D41170,5",
    "2031-02-30 12:00:00,10.0,20.0,D41170,6",
    "3/1/2031 12:00,1e1,+20.,,7,extra,fields",
]
AIRPORT_LINES = [
    *(
        json.dumps({"id": code, "City": code.title(), "gates": 3})
        for code in AIRPORTS[1:]
    ),
    '{"id": "QBRE", "City": "Elsewhere", "gates": 4.5, "open": true, "code": 7}',
    '{"id": "QNEW", "runways": [1, 2], "place": {"lat": 1.5}, "note": null, "code": "7"}',
    '{"City": "Nowhere", "visitors": 9000000000, "huge": 99999999999999999999}',
    '{"id": "QODD", "ID": "QNOT", "city": "lower", "a.b": 1, "`": {"x`y": []}, "fault": {}}',
    '{"id": "QMIX", "runways": [1, "two", {"n": 3}], "place": {"lat": "north", "VOID": null}}',
    '{"id": "QCUT", "Ci',
    "",
]


def write_edge_case_dataset(output_dir: Path) -> str:
    """Write all tables of the edge-case dataset and return its directory."""
    rng = random.Random(7)
    flights = [_generate_flight(rng) for _ in range(400)]
    json_lines = [
        make_flight_json(**_replace_non_finite(row)) for row in flights[100:]
    ] + MALFORMED_JSON_LINES * 2
    rng.shuffle(json_lines)
    legs_by_id = {row["_id"]: row for row in flights[:300] if row["_id"] is not None}
    pickups = [_generate_pickup(rng) for _ in range(200)]
    csv_lines = [_to_csv_line(row) for row in pickups]
    pickup_payloads = [
        f"{line},{rng.randrange(900, 960)}" for line in csv_lines
    ] + MALFORMED_PICKUP_LINES * 2
    quoted_lines = ['"2031-03-01 12:00:00","10.0","20.0","D4,1170"', '"","","",""']
    tables = {
        "flights": flights
        + [make_flight(depdelay=1440.0, crsdephour=10, dist=2000.0)] * 200,
        "flight_legs": [_to_edge_row(row) for row in legs_by_id.values()],
        "flight_lines": _to_line_rows(json_lines + [make_flight_json()] * 150),
        "flight_forecasts": [
            _add_prediction(row, rng) for row in flights + flights[:40]
        ],
        "flight_messages": _to_message_rows([*json_lines, None], rng),
        "airports": [
            {"id": code, "city": rng.choice([None, "Twin", "Å"])} for code in AIRPORTS
        ],
        "airport_lines": _to_line_rows(AIRPORT_LINES),
        "pickups": pickups
        + [{"dt": NOON, "lat": 10.0, "lon": 21.0, "base": "D41170"}] * 100,
        "pickup_lines": _to_line_rows(
            ["dt,lat,lon,base", *csv_lines, *MALFORMED_PICKUP_LINES, *quoted_lines]
        ),
        "pickup_messages": _to_message_rows(
            [*pickup_payloads, *pickup_payloads[:1] * 100, None], rng
        ),
        "centers": [
            dict(zip(TABLES["centers"].names, row, strict=True))
            for row in CENTERS[::-1]
        ],
    }
    return write_dataset(output_dir, tables)


def write_dataset(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the given rows as a Parquet dataset. Tables that are not provided are written empty."""
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        path = output_dir / f"{name}.parquet"
        path.mkdir()
        for part in (0, 1):
            table = pa.Table.from_pylist(rows[part::2], to_arrow_schema(schema))
            pq.write_table(table, path / f"part-{part}.parquet")
    return str(output_dir)


def _generate_flight(rng: random.Random) -> dict:
    def sample_value(typical_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.08 else typical_values)

    origin, dest = rng.choice(ROUTES)
    times = [0, 559, 600, 700, 701, 730, 1015, 1300, 1900, 2400]
    return {
        "_id": sample_value(
            [f"{origin}_{dest}_{rng.randrange(60)}"], [*EDGE_CASE_CODES, "QALDxQBRE_1"]
        ),
        "fldate": sample_value(["2031-06-30", "2031-07-01"], [None, ""]),
        "month": sample_value([6, 7], [None]),
        "dofw": sample_value([1, 2, 7], [None, 10]),
        "carrier": sample_value(["ZA1", "ZB2", "ZU3"], EDGE_CASE_CODES),
        "origin": sample_value([origin], EDGE_CASE_CODES),
        "dest": sample_value([dest], EDGE_CASE_CODES),
        "crsdephour": sample_value([0, 6, 10, 13, 19, 24], [None]),
        "crsdeptime": sample_value(times, [None, -5, 2500]),
        "depdelay": sample_value(DELAYS, NON_FINITE_VALUES),
        "crsarrtime": sample_value(times, [None, -5, 2500]),
        "arrdelay": sample_value(DELAYS, NON_FINITE_VALUES),
        "crselapsedtime": sample_value([45.0, 300.0], NON_FINITE_VALUES),
        "dist": sample_value([90.0, 800.0, 1500.0, 1501.0, 2500.0], NON_FINITE_VALUES),
    }


def _replace_non_finite(row: dict) -> dict:
    """Replace NaN and infinity with a placeholder string, since JSON cannot represent them."""
    return {
        name: (
            "unknown"
            if isinstance(value, float) and not math.isfinite(value)
            else value
        )
        for name, value in row.items()
    }


def _to_edge_row(row: dict) -> dict:
    return {EDGE_COLUMN_MAPPING.get(name, name): value for name, value in row.items()}


def _add_prediction(row: dict, rng: random.Random) -> dict:
    return row | {
        "pred_rf": rng.choice([0.0, 0.0, 1.0, 1.0, 0.5, None, math.nan]),
        "prob_rf": rng.choice(
            [0.0, -0.0, 0.25, 0.25, 0.75, rng.random(), *NON_FINITE_VALUES[:3]]
        ),
    }


def _generate_pickup(rng: random.Random) -> dict:
    minutes = rng.choice([0, 59, 60, 719, 720, -721, 31 * 1440, rng.randrange(3000)])
    return {
        "dt": None if rng.random() < 0.05 else NOON + timedelta(minutes=minutes),
        "lat": rng.choice(
            [9.5, 10.0, 11.875, 14.0, 14.5, -80.0] * 4 + NON_FINITE_VALUES
        ),
        "lon": rng.choice([20.0, 21.0, 21.5, 170.0] * 6 + NON_FINITE_VALUES),
        "base": rng.choice([*BASES, None]),
    }


def _to_csv_line(pickup: dict) -> str:
    values = {
        **pickup,
        "dt": pickup["dt"] and f"{pickup['dt']:%Y-%m-%d %H:%M:%S}",
    }.values()
    return ",".join("" if value is None else str(value) for value in values)


def _to_line_rows(lines: list[str]) -> list[dict]:
    """Build line rows with non-contiguous line numbers, interleaved across two files."""
    return [
        {"line_no": 2**33 + 3 * i, "file_name": "ab"[i % 5 == 4], "line_text": line}
        for i, line in enumerate(lines)
    ]


def _to_message_rows(values: list[str | None], rng: random.Random) -> list[dict]:
    """Build message rows with non-contiguous offsets and tied, out-of-order send times."""
    return [
        make_message(
            2**33 + 3 * i, value, rng.randrange(9), rng.choice([0, 0, 0, 1, 5])
        )
        for i, value in enumerate(values)
    ]
