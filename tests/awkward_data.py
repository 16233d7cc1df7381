"""Synthetic test data for every input, in which most rows are edge cases or deliberately malformed."""

import json
import math
from datetime import UTC, datetime, timedelta
from random import Random

from fieldobs.rules import NATIONAL_BOX, RECORDED_CLASSES
from tests.building import make_ring

BIRD_EMOJI = "\N{BIRD}"
LIGATURE = "\N{LATIN SMALL LIGATURE FI}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
FULL_WIDTH_FIVE = "\N{FULLWIDTH DIGIT FIVE}"

_SPECIES_LIST = [
    ("Avis una", 10, "early", "Avis una", "T.1"),
    ("Avis una", 10, "early", "Avis una", "T.1"),
    ("Avis prima", 1, None, "Avis una", "T.1"),
    ("Pöllö sp.", 2, "late", "Pöllö sp.", "T.2"),
    ("Pällä sp.", 3, None, "Pällä sp.", "T.3"),
    ("Vetus nomen", None, None, "Novum nomen", "T.4"),
    ("Duplex", 4, None, 'Zeta "dubia", a/b', "T.5"),
    ("Duplex", 4, None, "123", None),
    (BIRD_EMOJI, 5, None, f"Zeta {BIRD_EMOJI}", "T.6"),
    (LIGATURE, 5, None, f"Zeta {LIGATURE}", "T.7"),
    ("Sine nomine", 6, None, None, "T.8"),
    ("", 7, "", "", ""),
    (None, 8, None, "Nullius", "T.9"),
]
_IDENTIFIED_SPECIES = [row[0] for row in _SPECIES_LIST] + [
    "avis una",
    "Avis una ",
    "Longa",
    "Catena c",
    "Speech",
]

_TAXONOMY = [
    ("Alia avis", "Avis una, Longa minor", "T.20"),
    ("Avis una", None, "T.0"),
    (None, "Sine nomine, Catena a", "T.21"),
    ("Novum nomen", " Vetus nomen ,Longa,, Sine nomine", "T.4"),
    ("Avis una", "Avis prima", "T.1"),
    ("Pöllö sp.", f"{BIRD_EMOJI}x, a.*b, 100%", "T.2"),
    ("Pöllö sp.", "", None),
    ("Catena b", "Catena a", "T.22"),
    (" Catena c ", "Catena b", "T.23"),
    ("Catena a", "Catena c, line\nbreak", "T.24"),
    ("", "Duplex", "T.25"),
    (None, None, None),
]
_APP_NAMES = [
    *_IDENTIFIED_SPECIES,
    "Longa",
    "a",
    "?x",
    ".*",
    "%",
    "a_b",
    "una, Longa",
    "Catena",
    "line\nbreak",
    "Nova; 'avis'",
]

_DATES = [
    "2023-06-30",
    "2024-05-01",
    "2024-05-01",
    "2024-05-04",
    "2024-05-05",
    "2024-07-31",
    "2025-05-02",
]
_EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2024-13-45",
        "2024-05",
        "2024-6-7",
        "17.05.2024",
        "2023-02-29",
        "2024-02-29",
        "0000-05-01",
    ),
    *(
        "2024-05-01\n",
        " 2024-05-01",
        "-5-1",
        "2024-+5-01",
        f"2024-0{FULL_WIDTH_FIVE}-01",
        "1234567890-05-01",
    ),
    *(
        "1969-12-31",
        "2024-08-01",
        "2024-04-30",
        "2031-05-01",
        "2024-05-01-9",
        "2024-05-32",
        "2024-12-30",
    ),
]
_TIMES = [
    "00:00:00",
    "04:30:00",
    "05:00:00",
    "05:00:00",
    "05:30:00",
    "06:00:01",
    "23:59:59",
]
_EDGE_CASE_TIMES = [
    None,
    "",
    "5:07",
    "24:00:00",
    "05:60:00",
    "05:00:60",
    "05:00:00\n",
    "05:00:00.5",
]
_EDGE_CASE_POSITIONS = [
    *(
        (None, 25.0),
        (60.2, None),
        (math.nan, 25.0),
        (60.2, math.nan),
        (math.inf, 25.0),
        (60.2, -math.inf),
    ),
    *(
        (0.0, 0.0),
        (999.0, 999.0),
        (24.9, 60.2),
        (-84.0, -13.0),
        (84.0, 67.0),
        (84.1, 27.0),
        (90.0, -180.0),
    ),
    *(
        (NATIONAL_BOX.lat_min, NATIONAL_BOX.lon_max),
        (NATIONAL_BOX.lat_max + 1e-6, 25.0),
    ),
]
_PREDICTIONS = [0.95, 0.96, 0.9731, 0.99, 1.0]
_EDGE_CASE_PREDICTIONS = [
    None,
    math.nan,
    -1.0,
    0.0,
    -0.0,
    0.5,
    0.6999,
    0.7,
    0.8,
    0.9,
    0.9001,
    1.5,
]
_FEEDBACK = [
    None,
    "correct",
    " CORRECT ",
    "wrong",
    "Wrong ",
    "wrong\n",
    "",
    "unsure",
    ' a, "b"\r\nc\\',
]

_BATCH_BOUNDARY = datetime(2024, 5, 15, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)
_DAY = timedelta(days=1)
_ARRIVAL_TIMES = [
    _BATCH_BOUNDARY + offset
    for offset in (
        -14 * _DAY - _MICROSECOND,
        -6 * _DAY - _MICROSECOND,
        -6 * _DAY,
        -_DAY,
        -_MICROSECOND,
        0 * _DAY,
        _DAY,
        365 * _DAY,
    )
]

_UPLOADS = {
    "plain.csv": [
        "rec_id,user_anon,lat,lon,point_count_loc",
        "r1,u9,60.5,25,first",
        'r1,u9,-0.5,"25.25"," second, ""quoted"" \\"',
        'new1,"",,,',
        "",
        "new2,u1,60,25",
        "new2,u1,60,25,a,b",
        'new3,"open,60,25,a',
        'new3,mid"dle,60,25,a',
        'new3,"a"b,60,25,a',
        ',u1,"60,5",25,a',
        '"",u1,60,25,a',
        *(
            f"new4,u1,{number},25,a"
            for number in (
                '"60,5"',
                "n/a",
                "6e1",
                ".5",
                "5.",
                "+5",
                " 5",
                FULL_WIDTH_FIVE,
            )
        ),
        'new5,u1,60,25,"' + 'long ""text"", ' * 5000 + '"',
        "new6" + "," * 5000,
    ],
    "reordered.csv": [
        'client,"lon",rec_id,rec_id,LAT',
        "x,24.5,r2,r3,60",
        'x,24.5,"""",r3,n/a',
    ],
    "broken header.csv": ['"rec_id,lat', "r4,60", ""],
    "keyless.csv": ["user_anon", "u1"],
    "header+ä 100%.csv": ["rec_id"],
}

_NAME_LINES = [
    "scientific\tT.0\theader",
    "Avis una\tT.1\tvanha",
    f"{NO_BREAK_SPACE}Avis una\tT.1\tyksi\textra \r",
    "Pöllö sp.\tT.2\tpöllö",
    "Pällä sp.\tT.3\tpöllö",
    "Novum nomen\tT.4\tneljä",
    "Novum nomen\tT.4\t",
    "Zeta\tT.5\t\tnameless",
    "\tZeta\tT.6\tkuusi",
    "\tT.7\tshifted",
    'Zeta\t T.7\t"quoted"',
    "Sine nomine\tT.8\tkahdeksan",
    "",
]
_FINNISH_NAMES = ["yksi", "pöllö", "neljä", "kuusi", "kahdeksan", "Yksi", ""]

_SQUARES = [(n, e) for n in range(666, 671) for e in range(336, 341)]
_SQUARE_TEXT_FIELDS = '"name": " Ruutu; \\"x\\"\\n", "activityCategory": {"value": ""}, "birdAssociationArea": {"value": "A"}'
_EDGE_CASE_SQUARE_BODIES = [
    *(
        "",
        "null",
        "<html>",
        '{"error": "busy"}',
        f'[{{{_SQUARE_TEXT_FIELDS}, "data": []}}]',
        f"{{{_SQUARE_TEXT_FIELDS}}}",
    ),
    *(
        f'{{{_SQUARE_TEXT_FIELDS}, "data": {suffix}'
        for suffix in ("[", "null}", "{}}", '"[]"}', "[]} trailing", "[]}{}", "[]}\n")
    ),
    f'{{{_SQUARE_TEXT_FIELDS}, "data": [5, "x", [], {{"speciesId": "T.1", "atlasClass": 3}}, null, {{}}]}}',
    '{"name": "x", "activityCategory": "flat", "birdAssociationArea": {"value": "A"}, "data": []}',
    f'{{{_SQUARE_TEXT_FIELDS}, "data": []}}'.replace('"data"', "'data'"),
]
_VALID_PREDICTION_ENTRY = '{"predictions": [{"value": 2.675}]}'
_EDGE_CASE_ENTRIES = [
    None,
    {},
    5,
    [],
    {"predictions": []},
    {"predictions": {"value": 2}},
    {"predictions": [None, {"value": 2}]},
]
_EDGE_CASE_VALUES = [None, "2", True, [2], -1.125, 1e20]
_EDGE_CASE_PREDICTION_BODIES = [
    *(
        "",
        "[]",
        "{}",
        f'[{{"yksi": {_VALID_PREDICTION_ENTRY}}}]',
        f'{{"yksi": {_VALID_PREDICTION_ENTRY}',
        f'{{"yksi": {_VALID_PREDICTION_ENTRY}}} trailing',
    ),
    f'{{"yksi": {_VALID_PREDICTION_ENTRY}, "kuusi": null, "yksi": {{}}, "kuusi": {_VALID_PREDICTION_ENTRY}}}',
    '{"yksi": {"predictions": [{"value": 1E0}, 7, {"value": "x"}]}}',
]
_INVALID_FILE_NAMES = [
    "0667_338.json",
    "667_338.json.tmp",
    "667_338.JSON",
    "1234567890_1.json",
    "index.json",
]

_BOUNDARIES = [
    *make_ring(
        "Finland",
        0,
        0,
        [
            (24.213, 59.917),
            (25.831, 59.951),
            (25.79, 60.713),
            (25.017, 60.331),
            (24.251, 60.691),
        ],
    ),
    *make_ring(
        "Finland",
        0,
        1,
        [(24.51, 59.97), (24.52, 60.27), (25.01, 60.26), (25.02, 59.98)],
    ),
    *make_ring("Finland", 1, 0, [(24.741, 60.081), (24.763, 60.113), (24.789, 60.083)]),
    *make_ring(
        "Overlapia", 0, 0, [(25.1, 59.0), (25.1, 61.0), (33.0, 61.0), (33.0, 59.0)]
    ),
    *make_ring("Line", 0, 0, [(1.0, 1.0), (2.0, 2.0)]),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    uploads = [
        (name, line) for name, lines in sorted(_UPLOADS.items()) for line in lines
    ]
    atlas_squares = [
        *rng.sample(_SQUARES, 22),
        (667, 338),
        (667, 338),
        (None, 338),
        (-1, 5),
        (700, 1),
        (700, 2),
        (701, 1),
    ]
    return {
        "recordings": _shuffle_with_duplicates(
            rng, [_random_recording(rng, index) for index in range(400)]
        ),
        "identifications": _shuffle_with_duplicates(
            rng, [_random_identification(rng) for _ in range(2000)]
        ),
        "upload_lines": [
            (2 * index + 1, name, line) for index, (name, line) in enumerate(uploads)
        ][::-1],
        "species_list": _SPECIES_LIST,
        "app_species": [(name, index, None) for index, name in enumerate(_APP_NAMES)],
        "taxonomy": [(5 * index + 2, *row) for index, row in enumerate(_TAXONOMY)][
            ::-1
        ],
        "finnish_name_lines": list(enumerate(_NAME_LINES, 4))[::-1],
        "atlas_squares": [
            (index, n, e, "as listed") for index, (n, e) in enumerate(atlas_squares, 1)
        ],
        "square_documents": _build_documents(
            [_random_square_body(rng) for _ in _SQUARES], _EDGE_CASE_SQUARE_BODIES
        ),
        "prediction_documents": _build_documents(
            [_random_prediction_body(rng) for _ in _SQUARES],
            _EDGE_CASE_PREDICTION_BODIES,
        ),
        "boundaries": _BOUNDARIES[::-1],
    }


def _sample_value(rng: Random, typical_values: list, edge_cases: list) -> object:
    return rng.choice(typical_values if rng.random() < 0.8 else edge_cases)


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Add 10% duplicate rows and assign random line numbers that are unrelated to row order."""
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return [
        {**row, "line_no": line_no}
        for row, line_no in zip(rows, rng.sample(range(10 * len(rows)), len(rows)))
    ]


def _random_recording(rng: Random, index: int) -> dict:
    town_position = (
        round(rng.uniform(60.05, 60.45), 4),
        round(rng.uniform(24.5, 25.3), 4),
    )
    park_position = (
        round(rng.uniform(60.165, 60.19), 4),
        round(rng.uniform(24.92, 24.98), 4),
    )
    lat, lon = _sample_value(
        rng, [town_position, town_position, park_position], _EDGE_CASE_POSITIONS
    )
    return {
        "rec_id": _sample_value(
            rng,
            [f"r{index}"],
            [None, "", *(f"r{rng.randrange(400)}" for _ in range(10))],
        ),
        "user_anon": _sample_value(
            rng,
            ["station", "station", "u1", "u2", "U1"],
            [None, "", BIRD_EMOJI, LIGATURE],
        ),
        "date": _sample_value(rng, _DATES, _EDGE_CASE_DATES),
        "time": _sample_value(rng, _TIMES, _EDGE_CASE_TIMES),
        "len": _sample_value(rng, [30.0, 60.0], [None, math.nan, -1.0]),
        "rec_type": _sample_value(
            rng, ["point", "point", "direct", "interval"], [None, "Point", ""]
        ),
        "point_count_loc": _sample_value(
            rng, ["Äänekoski", " ÄÄNEKOSKI ", 'a,\n"b"'], [None, "", "  ", "\tx"]
        ),
        "lat": lat,
        "lon": lon,
        "received_at": rng.choice(_ARRIVAL_TIMES),
    }


def _random_identification(rng: Random) -> dict:
    return {
        "result_id": _sample_value(rng, [f"i{rng.randrange(3000)}"], [None, "", "i1"]),
        "rec_id": _sample_value(
            rng, [f"r{rng.randrange(420)}"], [None, "", "r1", "r2", "r3"]
        ),
        "species": rng.choice(_IDENTIFIED_SPECIES),
        "prediction": _sample_value(rng, _PREDICTIONS, _EDGE_CASE_PREDICTIONS),
        "orig_prediction": rng.choice(_EDGE_CASE_PREDICTIONS),
        "song_start": _sample_value(
            rng, [0.0, 3.0, 30.0, 45.0], [None, math.nan, -3.0, math.inf]
        ),
        "isseen": _sample_value(rng, [None, False], [True]),
        "isheard": _sample_value(rng, [None], [True, False]),
        "feedback": rng.choice(_FEEDBACK),
        "model_version": rng.choice(["m1", "m2", "", None]),
        "received_at": rng.choice(_ARRIVAL_TIMES),
    }


def _random_square_body(rng: Random) -> str:
    entries = [
        {
            "speciesId": _sample_value(
                rng, [f"T.{index}" for index in range(1, 8)], [None, ""]
            ),
            "atlasClass": _sample_value(
                rng,
                RECORDED_CLASSES,
                [None, "MY.atlasClassEnumE", "my.atlasclassenuma"],
            ),
        }
        for _ in range(rng.randrange(7))
    ]
    document = {
        "data": entries,
        "name": rng.choice(["Ruutu", f' Kylä; "{BIRD_EMOJI}"\n']),
        "activityCategory": {"key": 1, "value": rng.choice(["low", "high", ""])},
        "birdAssociationArea": {"value": rng.choice(["East", "east"])},
    }
    return json.dumps(
        document, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _random_prediction_body(rng: Random) -> str:
    def random_entry() -> object:
        value = _sample_value(
            rng, [0.999, 1, 1.005, 1.115, 1.125, 1.245, 2.675], _EDGE_CASE_VALUES
        )
        return _sample_value(
            rng, [{"predictions": [{"value": value}, {"value": 9}]}], _EDGE_CASE_ENTRIES
        )

    return json.dumps(
        {name: random_entry() for name in _FINNISH_NAMES},
        ensure_ascii=rng.random() < 0.5,
    )


def _build_documents(
    valid_bodies: list[str], edge_case_bodies: list[str]
) -> list[tuple[str, str]]:
    return [
        *((f"{n}_{e}.json", body) for (n, e), body in zip(_SQUARES, valid_bodies)),
        *((f"700_{e}.json", body) for e, body in enumerate(edge_case_bodies, 1)),
        *((name, valid_bodies[0]) for name in _INVALID_FILE_NAMES),
        ("999999999_999999999.json", max(valid_bodies, key=len)),
    ]
