"""Small randomized edge-case tables with nulls, duplicates, ties and malformed JSON.

All names, documents and corrupted strings are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

NAN, INFINITY = float("nan"), float("inf")

REGISTERED_IDS = [0, -3, 2**40 + 1, *range(1, 140)]
IDS = [*REGISTERED_IDS, 900, 901, 902]
NAMES = [
    None,
    "",
    "Elm St",
    "ELM ST.",
    " Elm Sq ",
    "Elk",
    "E",
    "Oak Rd off",
    'the "old" \\ span\r\nnorth',
    "Cañada \U0001f6e3  \x00",
    "Kİ",
    "Long " * 700,
]
LABELS = [
    None,
    "",
    "R8.25",
    "8.25L",
    "-3.5",
    "8,25",
    ".75",
    "31.",
    ".",
    "R",
    "1.2.3",
    "1^2",
    "８.５",
    "0.0000005",
]
LABELS += ["999999999999.9999994", "999999999999.9999995", "12", "1e3"]
POSTMILES = [
    None,
    NAN,
    INFINITY,
    1e9,
    -0.02,
    0.0,
    0.03,
    1.0,
    1.0,
    1.0005,
    1.05,
    1.051,
    1.5,
    2.0,
    2.5,
    3.25,
    7.0,
]
POSITIONS = [
    *[
        (None, 5),
        (0, 0),
        (0, 0.0005),
        (-120.5, 33),
        (33, 181),
        (90, 10),
        (90, -170),
        (89.9996, 0),
    ],
    *[
        (10, 179.9998),
        (10, -179.9998),
        (33, -120),
        (33, -120),
        (33.0008, -120),
        (33.0016, -120),
        (33.02, -120),
    ],
]
POINTS = [
    *[
        (0, 0),
        (None, 33),
        (NAN, 1),
        (5, INFINITY),
        (33, -120),
        (-120.0, 33.0),
        (-120.0, 33.0),
        (180.0, 10.0),
    ],
    *[
        (-120.00412345678912, 33.00000000000051),
        (0.0001, 0.00002),
        (77.0, 89.999),
        (-120.0, 33.009),
    ],
]
DATES = [
    "2010-12-31",
    "2011-01-01",
    "2012-02-29",
    "2012-07-04",
    "2013-12-31",
    "2014-01-01",
    "2014-06-15",
]
DATES += ["2015-09-22", "2016-03-01"]
LANES = [None, -1, 0, 2, 2, 2, 3, 99]
LENGTHS = [None, -1, 0, 0.5, 0.5, 0.5, 0.333, 1, 99.999]
TYPES = ["ML"] * 7 + ["OR", "OR", "FR", "HV", "ml", "ML ", "", None]
ROADS = (
    [(7, "N")] * 5
    + [(7, "S")] * 3
    + [(8, "E"), (7, "n"), (7, None), (None, "N"), (None, None)]
)
DISTRICTS = [1, 1, 1, 2, 2, 3, 2**35, None]

INVALID_DOCUMENTS = [
    "",
    "null",
    "7",
    '"text"',
    '[{"_id":"1"}]',
    '{"_id":"1","2014":{"rawdata":1',
    '{"_id":"1"} trailing',
    '{"_id":"1"}{"_id":"2"}',
    '{"_id":"1"},0]',
    "{'_id':'1'}",
    '{"_id":"1","n":NaN}',
]
JSON_VALUES = [
    None,
    True,
    False,
    0,
    1,
    1.0,
    "1",
    "1.0",
    2.5,
    12345678901234567890,
    "failed",
    "[1]",
    [],
    {},
    1e-7,
]
JSON_VALUES += [
    [3, "4", None, 5.5, True, [6]],
    [7, 7, 9],
    {"b": {"c": [1, None]}, "a": '"12"\\'},
]
ANNOTATIONS = [
    "rawdata",
    "vdsimputed",
    "vdsraw_chain_lengths",
    "truckimputation_chain_lengths",
]
ANNOTATIONS += ["Rawdata", "", "x.properties", "￿", "\U0001f6e3"]
DATE_LISTS = [
    None,
    "",
    "{}",
    "{NULL}",
    '{"2007-03-09 00:00:00",2007-01-17}',
    "{2008-13-45,x,,2008-13-45}",
]
DATE_LISTS += ["12008-05-021 2008-01-01", "２００８-01-01"]
GEOJSON_TEXTS = [
    None,
    " null ",
    "{}",
    '{"type":"Point","crs":{"properties":{"name":"EPSG:4326"}},"coordinates":[-120.5,33]}',
    '{"type":4,"crs":{"properties":[]},"coordinates":["1",true]}',
    '{"coordinates":[1e2]}',
    '{"coordinates":{"0":1}}',
    *INVALID_DOCUMENTS,
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_lookup_rows(values: list) -> list[tuple]:
        rows = [
            (id_, pick(values))
            for id_ in IDS
            for _ in range(pick([0, 1, 1, 1, 1, 1, 1, 2]))
        ]
        return add_duplicates(
            [
                (id_, *value) if isinstance(value, tuple) else (id_, value)
                for id_, value in rows
            ]
        )

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    def make_releases(id_: int) -> list[tuple]:
        start = rng.randrange(len(DATES))
        dates = DATES[start : pick([start + 1, start + 2, None, None, None])]
        return [
            (id_, date, pick(LANES), pick(LENGTHS))
            for date in dates
            for _ in range(pick([0, 1, 1, 1, 2]))
        ]

    def make_timestamp() -> datetime:
        offset = timedelta(
            minutes=30 * rng.randrange(14), microseconds=pick([0, 0, 0, 1, -1])
        )
        return datetime(2016, 3, 31, 21, tzinfo=UTC) + offset

    def make_attributes() -> tuple:
        return pick(NAMES), pick(LABELS), pick(POSTMILES), *pick(POSITIONS)

    detectors = {id_: make_attributes() for id_ in REGISTERED_IDS}

    def make_feed_line(line_id: int) -> tuple:
        id_ = pick([None, 1, 1, 2, pick(IDS), pick(IDS)])
        attributes = pick([make_attributes(), detectors.get(id_, make_attributes())])
        version = pick([None, "2012-07-04", "2015-09-22", "2016-03-01", "2016-04-02"])
        road_fields = (
            pick(LANES),
            pick(LENGTHS),
            *pick(ROADS),
            pick(TYPES),
            pick(DISTRICTS),
        )
        return line_id, id_, version, *attributes, *road_fields, make_timestamp()

    def make_put(put_id: int) -> tuple:
        doc_id = pick(["1", "1", "2", "01", "new", str(pick(IDS)), str(pick(IDS))])
        body = pick(
            [
                None,
                _generate_document(rng, "other"),
                *[_generate_document(rng, doc_id)] * 6,
            ]
        )
        return (
            put_id,
            doc_id,
            pick([None, "1-old", "2-now", "2-now"]),
            body,
            make_timestamp(),
        )

    def make_legacy_row() -> tuple:
        attributes = (
            pick(NAMES),
            pick(LABELS),
            pick(POSTMILES),
            pick([None, "33.1"]),
            "-120",
            pick(LANES),
            "0.50",
        )
        year = pick([None, 999, 10_000, 2008, 2008, 2009, 2015])
        return (
            pick(IDS),
            *attributes,
            *pick(ROADS),
            pick(TYPES),
            1,
            pick(DATE_LISTS),
            year,
            pick(GEOJSON_TEXTS),
        )

    doc_ids = [
        "1",
        "2",
        "01",
        "weigh.12",
        "a",
        "ab",
        "Z",
        "",
        *map(str, rng.sample(IDS[5:], 90)),
        "0",
    ]
    return {
        "detectors": [(id_, *values) for id_, values in detectors.items()],
        "detector_versions": add_duplicates(
            [row for id_ in IDS for row in make_releases(id_)]
        ),
        "point_links": make_lookup_rows([None, 998, 999, 5, 5, 5, *range(len(POINTS))]),
        "geo_points": [(gid, *point) for gid, point in enumerate(POINTS)],
        "detector_types": make_lookup_rows(TYPES),
        "detector_districts": make_lookup_rows(DISTRICTS),
        "detector_freeways": make_lookup_rows(ROADS),
        "stored_docs": [
            (doc_id, "2-now", _generate_document(rng, doc_id)) for doc_id in doc_ids
        ],
        "doc_puts": add_duplicates([make_put(put_id) for put_id in range(120)]),
        "legacy_rows": add_duplicates([make_legacy_row() for _ in range(250)]),
        "release_feed": add_duplicates(
            [make_feed_line(line_id) for line_id in range(300)]
        ),
    }


def _generate_document(rng: random.Random, doc_id: str) -> str:
    pick = rng.choice
    if rng.random() < 0.15:
        return pick(INVALID_DOCUMENTS)

    def maybe_corrupt(value: object) -> object:
        return value if rng.random() < 0.8 else pick(JSON_VALUES)

    def fuzz_fields(fields: dict, keep_probability: float) -> dict:
        return {
            name: maybe_corrupt(value)
            for name, value in fields.items()
            if rng.random() < keep_probability
        }

    def make_record() -> object:
        dates = [
            *DATES,
            "2013-02-30",
            "2013-2-3",
            "2013-03-03\n",
            "2013-03-04 00:00:00",
        ]
        fields = {
            "name": pick(NAMES[:-1]),
            "cal_pm": pick(LABELS),
            "abs_pm": pick([1, 1.5]),
            "latitude_4269": pick(["33.000000", "33"]),
            "longitude_4269": "-120.000000",
            "lanes": pick([2, 3.0, 2**31]),
            "segment_length": "0.500",
            "freeway": pick([7, 2**63 - 1, 2**63]),
            "direction": "N",
            "vdstype": "ML",
            "district": 1,
            "versions": [maybe_corrupt(pick(dates)) for _ in range(pick([0, 1, 3]))],
            "geojson": {"coordinates": [maybe_corrupt(-120.5), maybe_corrupt(33)]},
        }
        return maybe_corrupt(fuzz_fields(fields, 0.85))

    def make_year() -> dict:
        files = {
            digest: fuzz_fields({"file": pick(["a.csv", "A.csv"]), "records": 5}, 0.9)
            for digest in "xyz"
        }
        fields = {name: pick(JSON_VALUES) for name in ANNOTATIONS}
        fields |= {
            "csv_parse_2cdb": fuzz_fields(files, 0.6),
            "properties": [make_record() for _ in range(pick([0, 1, 2]))],
        }
        return fuzz_fields(fields, pick([0, 0.5, 0.8, 0.8]))

    keys = [
        "0999",
        "2008",
        "2012",
        "2014",
        "2015",
        "2016",
        "20145",
        "2014_old",
        "2014\n",
        "２０１４",
    ]
    body = fuzz_fields({"_id": doc_id, "_rev": "2-now"}, 0.95) | fuzz_fields(
        {key: make_year() for key in keys}, 0.4
    )
    return json.dumps(
        body, ensure_ascii=pick([True, False]), indent=pick([None, None, 1])
    )
