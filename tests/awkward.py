"""Small edge-case input tables with nulls, ties, duplicates, malformed text and hot keys.

All data is synthetic, and the malformed JSON is intentional. The data is skewed: one place has a third of the
sightings, one ID has a quarter of the raw rows, and a third of the places share the same coordinates.
"""

import json
import random
from datetime import timedelta
from itertools import product

from leadgrid.settings import BUSINESS_TYPES
from tests.builders import (
    NEW_YEAR,
    RUN_AT,
    make_cell,
    to_degrees,
    make_landed_file,
    location,
    make_response,
    make_sighting,
)

NAMES = (
    *(
        "Spice Garden",
        "spicegarden",
        "Spice Gardens",
        "SPICE GARDEN 2",
        "Tiffin Room",
        "Tiffin Rooms",
    ),
    *(
        "Café 🍛 Nine",
        "Café 🍛 Nine",
        "Café 🍛 Nines",
        'The "Best", Hostel',
        "Back\\slash\\",
        "Two\nLines",
    ),
    *(" padded ", "#1 Mess", "[Closed] Stores", "true", "ab", "", None),
)
ADDRESSES = (
    *[
        f"{house_number}, Mill Rd, Old Bazaar, Testpur, Nowhere Pradesh 500001, India"
        for house_number in range(8)
    ],
    "9, Old Bazaar, Road, Testpur, Nowhere Pradesh 500001, India",
    "9, Old Bazaar, Block, Testpur, Nowhere Pradesh 500001, India",
    "Plot 123456, Ring Rd, New Colony, Mockabad, Elsewhere 500002, India",
    "3,  Ring Rd ,\tNew Colony,Mockabad,Elsewhere 5000027, India",
    "4, Ring Rd, కొత్త, Mockabad, Elsewhere, India",
    "Lane, Testpur, Nowhere Pradesh 500001, India",
    "5, India, Testpur, Nowhere Pradesh 500001, INDIA",
    *("Testpur, India", "", None),
)
PHONES = (
    *(f"+91 00000 0000{digit}" for digit in range(8)),
    "+91 1800 000 000",
    "1860 000",
    "000-12",
    "",
    None,
)
STATUSES = (
    *["OPERATIONAL"] * 12,
    "CLOSED_TEMPORARILY",
    "PERMANENTLY_CLOSED",
    "CLOSED_PERMANENTLY",
    "operational",
    None,
)
RATINGS = (3.4, 3.5, 3.9, 4.0, 4.2, 4.2, 4.9, 5.0, -1.0, 7.5, None)
REVIEWS = (0, 9, 10, 49, 50, 299, 300, 300, 2**31 - 1, -1, None)
BAD_LOCATIONS = (
    {"latitude": 0.0, "longitude": 0.0},
    {"latitude": 95.0, "longitude": 82.0},
    {"latitude": 16.0},
    {},
)
MISTYPED_FIELDS = (
    {"rating": "4.4"},
    {"rating": "good"},
    {"userRatingCount": 12.5},
    {"userRatingCount": "301"},
    {"userRatingCount": 2**31},
    {"displayName": "Bare Name"},
    {"internationalPhoneNumber": 910000000001},
    {"location": None},
    {"id": None},
    {"types": ["food"], "openingHours": {"openNow": True}},
)
PLACE_IDS = [*(f"p{index}" for index in range(200)), "P1", "é", "🍛", "￿"]
CELLS = list(product(range(-3, 4), repeat=2))


def generate_edge_case_tables(seed=7):
    """Generate the rows of each input table, keyed by table name."""
    rng = random.Random(seed)
    files = _generate_landed_files(rng)
    return {
        "sightings": _generate_sightings(rng),
        "raw_places": _generate_raw_places(rng),
        "landed_files": files,
        "api_responses": _generate_api_responses(rng),
        "fetch_tasks": _generate_fetch_tasks(rng, [file["file_key"] for file in files]),
        "search_cells": [
            make_cell(q, r)
            for q, r in [*CELLS, (70, -65)]
            if rng.random() < 0.75 or q == 70
        ],
        "hubs": _generate_hubs(rng),
        "territories": _generate_territories(),
    }


def _random_location(rng):
    draw = rng.random()
    if draw < 0.33:
        return location(123.4, -56.7)
    if draw < 0.9:
        return location(rng.gauss(0, 700), rng.gauss(0, 700))
    return rng.choice([*BAD_LOCATIONS, {"latitude": 82.0, "longitude": 16.0}])


def _random_document(rng, place_id=None):
    fields = {
        "id": place_id or rng.choice(PLACE_IDS),
        "displayName": {"text": rng.choice(NAMES), "languageCode": "en"},
        "formattedAddress": rng.choice(ADDRESSES),
        "internationalPhoneNumber": rng.choice(PHONES),
        "rating": rng.choice(RATINGS),
        "userRatingCount": rng.choice(REVIEWS),
        "websiteUri": rng.choice(["https://shop.example/?a=1,2", "", None]),
        "businessStatus": rng.choice(STATUSES),
        "location": _random_location(rng),
    } | (rng.choice(MISTYPED_FIELDS) if rng.random() < 0.15 else {})
    return {
        name: value
        for name, value in fields.items()
        if value is not None or rng.random() < 0.5
    }


def _random_tagged_document(rng, place_id=None):
    tags = {
        "_business_type": rng.choice([*BUSINESS_TYPES, None]),
        "_search_lat": 16.0,
        "_search_lng": "82.0",
    }
    return _random_document(rng, place_id) | tags | {"_h3_index": "0_0"}


def _with_duplicates(rng, rows):
    rows = [*rows, *rng.sample(rows, len(rows) // 10), *[rows[0]] * 40]
    return rng.sample(rows, len(rows))


def _generate_sightings(rng):
    rows = []
    for sighting_id in range(900):
        place_id = (
            "everywhere"
            if sighting_id % 3 == 0
            else rng.choice([*PLACE_IDS[100:], None, None])
        )
        day = rng.choice([0, 1, 2, 4, 9, 30, 31, 57, 58, 59, 60, 89])
        # Use few variants per place, so that values repeat consecutively and revert to earlier ones.
        variant_rng = random.Random(f"{place_id}/{rng.choice([0, 0, 0, 1, 2, 3])}")
        ingest_day = rng.choice([day, day, day, day + 3, None])
        columns = {
            "name": variant_rng.choice(NAMES),
            "address": variant_rng.choice(ADDRESSES),
            "phone": variant_rng.choice(PHONES),
            "rating": rng.choice(RATINGS),
            "review_count": rng.choice(REVIEWS),
            "business_status": variant_rng.choice(STATUSES[8:]),
            **dict.fromkeys(["latitude", "longitude"]) | _random_location(variant_rng),
            "business_type": rng.choice(BUSINESS_TYPES),
            "cell_id": "{}_{}".format(
                *rng.choice([(0, 0), rng.choice(CELLS), variant_rng.choice(CELLS)])
            ),
            "fetched_at": NEW_YEAR
            + timedelta(
                days=day, seconds=rng.choice([0, 0, 0.5, 60, 3600, 86399.999999])
            ),
            "ingested_at": (
                None
                if ingest_day is None
                else NEW_YEAR + timedelta(days=ingest_day + 1)
            ),
        }
        rows.append(make_sighting(sighting_id, place_id, **columns))
    return _with_duplicates(rng, rows)


def _generate_raw_places(rng):
    ids = [*PLACE_IDS, *rng.sample(PLACE_IDS, 40), *["everywhere"] * 90]
    payloads = [
        json.dumps(_random_tagged_document(rng, place_id), ensure_ascii=False)
        for place_id in ids
    ]
    payloads += [
        None,
        "",
        "null",
        "[1]",
        '"text"',
        payloads[0][:-9],
        f"{payloads[1]} trailing",
    ] * 4
    timestamps = [RUN_AT - timedelta(hours=hours) for hours in (5, 5, 5, 30, 700)]
    return [
        {
            "load_seq": load_seq,
            "raw_data": payload,
            "ingested_at": rng.choice([*timestamps * 4, None]),
        }
        for load_seq, payload in enumerate(rng.sample(payloads, len(payloads)))
    ]


def _generate_landed_files(rng):
    files = []
    for (q, r), business_type in product([*CELLS, (-65, 64)], BUSINESS_TYPES):
        count = rng.choice([0, 0, 1, 3, 19, 20])
        documents = [
            _random_tagged_document(rng, rng.choice([None, None, "everywhere"]))
            for _ in range(count)
        ]
        valid_json = json.dumps(
            [None, "text"] * (rng.random() < 0.2) + documents,
            indent=rng.choice([None, 2]),
        )
        body = rng.choice(
            [
                *[valid_json] * 16,
                "",
                valid_json[:-1],
                f"{valid_json}]",
                '{"error": 500}',
            ]
        )
        if rng.random() < 0.8:
            files.append(
                make_landed_file(
                    f"{q}_{r}",
                    business_type,
                    body,
                    RUN_AT - timedelta(days=rng.choice([1, 30, 31])),
                )
            )
    unexpected_keys = [
        "raw/0_0/hostel.json.tmp",
        "raw/0_0/Hostel.json",
        "raw/0_0/bar.json",
        "raw//hostel.json",
        "raw/0_0/",
    ]
    unexpected_keys += [
        "old/raw/0_0/hostel.json",
        "raw/0_0/hostel.json\n",
        "raw/not a cell/hostel.json",
    ]
    return files + [
        make_landed_file("", "", [_random_tagged_document(rng)]) | {"file_key": key}
        for key in unexpected_keys
    ]


def _generate_api_responses(rng):
    searches = [*product(CELLS, BUSINESS_TYPES)] * 2 + [((0, 0), "hostel")] * 100
    rows = []
    for request_id, ((q, r), business_type) in enumerate(searches):
        success_body = {
            "places": [None] * (rng.random() < 0.1)
            + [_random_document(rng) for _ in range(rng.randrange(4))]
        }
        failures = [
            (429, {"error": 429}),
            (None, None),
            (200, '{"places": ['),
            (200, "[]"),
        ]
        status, body = rng.choice([*[(200, success_body)] * 8, (200, {}), *failures])
        requested_at = RUN_AT - timedelta(minutes=rng.choice([1, 1, 60, 61]))
        columns = {
            "status_code": status,
            "requested_at": requested_at,
            "attempt": rng.randint(1, 3),
        }
        rows.append(
            make_response(request_id, f"{q}_{r}", business_type, body, **columns)
        )
    return _with_duplicates(rng, rows)


def _generate_fetch_tasks(rng, file_keys):
    key_lists = [
        None,
        [],
        [None, "raw/9_9/hostel.json"],
        file_keys[-8:],
        [file_keys[0]] * 30,
    ]
    key_lists += [rng.sample(file_keys, 4) for _ in range(15)]
    return [
        {
            "task_id": task_id,
            "run_date": RUN_AT.date() - timedelta(task_id % 3),
            "cell_id": "0_0",
            "file_keys": task_keys,
        }
        for task_id, task_keys in enumerate(key_lists)
    ]


def _generate_hubs(rng):
    coordinates = [to_degrees(rng.gauss(0, 1500), rng.gauss(0, 1500)) for _ in range(6)]
    coordinates += [
        coordinates[0],
        coordinates[0],
        (None, 82.0),
        (91.0, 82.0),
        (0.0, 0.0),
    ]
    return [
        {
            "hub_id": 50 - index,
            "lat": lat,
            "lng": lng,
            "rings": [1, 0, 3, None, -1][index % 5],
        }
        for index, (lat, lng) in enumerate(coordinates)
    ]


def _generate_territories():
    def make_ring(*vertices):
        return [list(reversed(to_degrees(x, y))) for x, y in vertices]

    square = make_ring((-1503, -1507), (1511, -1507), (1511, 1519), (-1503, 1519))
    boundaries = [
        square,
        [*square[::-1], square[-1], square[-1]],
        make_ring((-2003, -2011), (2017, 1999), (2017, -2011), (-2003, 1931)),
        make_ring(
            (-2503, -2011), (2521, -2011), (2521, 2027), (7, -503), (-2503, 2027)
        ),
        make_ring((-60_007, -1009), (60_013, -997), (11, 3001)),
        make_ring((11, 11), (23, 11), (23, 23)),
        *(
            None,
            [],
            square[:2],
            [*square, [82.0]],
            [*square, [82.0, 91.0]],
            [*square, None],
            [*square, [82.0, None]],
        ),
    ]
    return [
        {
            "territory_id": index,
            "territory_name": f"Zone {index}" if index % 3 else None,
            "boundary": boundary,
        }
        for index, boundary in enumerate(boundaries)
    ]
