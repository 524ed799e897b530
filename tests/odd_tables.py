"""Generate small test tables dominated by edge-case values.

All data is synthetic, including the malformed JSON and CSV. Values are sampled from short lists to produce key
collisions, ties and null-to-null comparisons.
"""

import json
from datetime import date, datetime, time, timedelta
from random import Random

from eventspans.functions.feed_json import ADULT_AUDIENCE, FAMILY_AUDIENCE

NAN, INF = float("nan"), float("inf")
LONG_NAME = "🎭" * 48 + "e\u0301"
LONG_VENUE = "Den gamle store salen bak de nordlige stigene"

CITIES = ["Ås", "Ås", "Ås", "ås", "Ås ", "Nordvik", ""]
CATEGORIES = ["Music", "Music", "Music", "Arts", "music", "", None]
NAMES = [
    "Revue",
    "Revue",
    "Revue",
    "REVUE",
    "",
    " a,b ",
    'say "hi"\r\n\\',
    "null",
    LONG_NAME,
    LONG_NAME + "1",
    LONG_NAME + "2",
    "\uffff",
    None,
]
VENUES = [
    "Hall X",
    "Hall X",
    "Hall X",
    "hallx",
    "Blå Sal",
    "BLÅ SAL",
    'Sal "2", øst ',
    "",
    "Old Hall",
    LONG_VENUE,
    None,
]
VENUE_NAME_VARIANTS = [
    *VENUES,
    '"Hall X"',
    '""Old Hall',
    ' "Hall X"',
    '"',
    "Hal X😀",
    "Blå sol",
    "HALL X",
    "x",
    LONG_VENUE[1:] + "!",
]
DECIMALS = [
    "59.9",
    "59.9",
    "59.9",
    "59.90",
    "10.7",
    "-0",
    "0",
    "",
    "59,9",
    "1e1",
    "+1",
    "5.",
    "7\n",
    "٣",
    "200",
    None,
]
COORDINATES = [
    *[(None, None)] * 4,
    *[
        (59.9, 10.7),
        (59.9, 10.7),
        (59.905, 10.705),
        (59.909, 10.7),
        (None, 10.7),
        (59.9, None),
        (0.0, 0.0),
    ],
    *[
        (-0.0, 5.0),
        (0.0, 5.0),
        (NAN, 1.0),
        (INF, 1.0),
        (91.0, 0.0),
        (89.999, 10.0),
        (89.998, -170.0),
    ],
    *[(1.0, 179.999), (1.0, -179.998)],
]
DAYS = [
    date(2024, 2, 26) + timedelta(offset) for offset in (0, 1, 2, 3, 4, 5, 7, 8, 40)
] + [None]
SNAPSHOTS = [
    date(2023, 10, 31),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 28),
]
TIMESTAMPS = [
    datetime(2023, 1, 1),
    datetime(2023, 3, 26, 2, 30, 0, 1),
    datetime(2024, 2, 4, 3),
    None,
]
ALIASES = {
    "Old Hall": "Hall X",
    "Older Hall": "Old Hall",
    "Oldest Hall": "Older Hall",
    "Blå Sal": "Blå Sal",
    "Salen": "Blå Sal",
    "hallx": 'Sal "2", øst ',
    '"Hall X"': "Never used",
    "Loop 1": "Loop 2",
    "Loop 2": "Loop 1",
    "Into the loop": "Loop 1",
}
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    "7",
    '{"_embedded":{"events":[{"name"',
    "{} x",
    "{},{}",
    "{}{}",
]
EMPTY_BODIES = [
    "{}",
    ' {"_embedded":{"events":[]},"page":{"totalElements":4}}\n',
    '{"_embedded":{"events":{"a":1}}}',
]
CSV_LINES = [
    *[
        "index,latitude,longitude",
        "",
        ",1,2",
        '"",1,2',
        "Hall X,1",
        "Hall X,1,2,3",
        "Hall X,,",
    ],
    *["Hall X,1,2 ", "Hall X,1e1,2"],
    *[
        '"Hall X,1,2',
        'Hall "X",1,2',
        '"Hall" X,1,2',
        "Hall X,1.5,-2",
        'Hall X,"3","4.25"',
        '"Sal ""2"", øst ",5,6',
    ],
    *[
        "a\\,7,8",
        '"a\\",7,8',
        " Blå Sal,1,2",
        "Blå Sal,300,2",
        "\ufeffHall X,1,2",
        "#x,1,2",
        "null,1,2",
        '"""",1,2',
    ],
    *[
        '"a\nb",1,2',
        "Hall X,1,2\n",
        '"index",latitude,longitude',
        '"' + 'x""' * 5000 + '",1,2',
    ],
]


def _generate_capped_pages(rng: Random) -> list[dict]:
    """Generate responses for every subrange of a few short windows, with inconsistent totals and some duplicates."""
    rows, start = [], date(2024, 1, 28)
    windows = [
        (n, first, last)
        for n in range(12)
        for last in range(n % 5 + 1)
        for first in range(last + 1)
    ]
    for request_id, (search_id, first, last) in enumerate(
        windows + rng.sample(windows, 20)
    ):
        totals = {
            "totalElements": rng.choice([0, 4, 1000, 1001, 5000, 5000, None, "1001"])
        }
        for page in rng.choices(range(7), [3, 2, 2, 2, 2, 2, 1], k=14):
            totals["totalPages"] = rng.choice([1, 9, 9, 9, 9, None])
            body = json.dumps(
                {
                    "_embedded": {"events": [{}] * rng.choice([0, 2, 2, 2, 2, 2])},
                    "page": totals,
                }
            )
            row = {
                "request_id": request_id,
                "page": page,
                "search_id": search_id,
                "snapshot": start,
                "window_start": start + timedelta(first),
                "window_end": start + timedelta(last),
                "city": "Ås",
                "fetched_at": datetime(2024, 1, 28),
                "status": rng.choice([200] * 12 + [429]),
                "body": rng.choice([body] * 12 + [body[:-1], None]),
            }
            rows.append(
                next(
                    (
                        prev
                        for prev in rows
                        if (prev["request_id"], prev["page"]) == (request_id, page)
                    ),
                    row,
                )
            )
    return rows


def build(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    pick = rng.choice

    def make_ids(prefix: str, count: int) -> list[str]:
        return [
            f"{pick(['0', '7', 'f', 'Z', 'å', '😀'])}{prefix}{index}"
            for index in range(count)
        ]

    def pick_coordinates() -> dict:
        return dict(zip(["latitude", "longitude"], pick(COORDINATES)))

    city_names = ["Ås", "Ås", "Nordvik", "ÅS", None]
    category_names = ["Music", "Music", "Arts", "Arts ", None]
    city_ids = make_ids("c", len(city_names))
    category_ids = make_ids("k", len(category_names))
    venue_ids = make_ids("v", 60)
    event_ids = make_ids("e", 900)
    restaurant_ids = make_ids("r", 30)
    hot_key_venue = {
        "id": "0",
        "name": "Hall X",
        "cities_id": min(city_ids[:2]),
        "latitude": None,
        "longitude": None,
    }
    links = {
        (pick([*event_ids, "gone"]), pick([*restaurant_ids[:6], "gone"]))
        for _ in range(900)
    }
    return {
        "capped_pages": _generate_capped_pages(Random(seed)),
        "cities": [
            {"id": i, "name": name, "created_at": pick(TIMESTAMPS)}
            for i, name in zip(city_ids, city_names)
        ],
        "categories": [
            {
                "id": i,
                "name": name,
                "description": pick(["", "text", None]),
                "created_at": pick(TIMESTAMPS),
            }
            for i, name in zip(category_ids, category_names)
        ],
        "venues": [hot_key_venue]
        + [
            {"id": i, "name": pick([*VENUES, '"Old Hall"'])}
            | {"cities_id": pick([*city_ids[:3], *city_ids, "gone", None])}
            | {"created_at": pick(TIMESTAMPS)}
            | pick_coordinates()
            for i in venue_ids
        ],
        "event_facts": [
            {
                "id": i,
                "name": (name := pick(NAMES)) and name[:50],
                "event_category_id": pick(
                    [*category_ids[:2] * 3, *category_ids, "gone", None]
                ),
                "event_size": pick(
                    ["Unknown", "Small", "Medium", "Large", "large", None]
                ),
                "location_id": pick(
                    ["0", "0", pick(venue_ids), pick(venue_ids), pick(["gone", None])]
                ),
                "audience_type": pick(
                    [
                        ADULT_AUDIENCE,
                        ADULT_AUDIENCE,
                        FAMILY_AUDIENCE,
                        " a,, b\t,",
                        "",
                        None,
                    ]
                ),
                "is_sold_out": pick([True, False, None]),
                "start_date": pick([*DAYS, date(2023, 10, 25), date(2023, 11, 3)]),
                "end_date": pick([None, None, pick(DAYS[:6])]),
                "created_at": pick(TIMESTAMPS),
            }
            for i in event_ids
        ],
        "restaurants": [
            {
                "id": i,
                "name": pick(["Sentrum", "Sentrum", "Havna", None]),
                "city": pick([*CITIES, None]),
            }
            | pick_coordinates()
            for i in restaurant_ids
        ],
        "event_restaurants": [
            {"events_id": event, "restaurant_id": restaurant}
            for event, restaurant in sorted(links)
        ],
        "city_settings": [
            {"city": "Ås", "is_active": True, "restaurant": "Sentrum"},
            {"city": "ås", "is_active": True, "restaurant": "Sentrum"},
            {"city": "Nordvik", "is_active": False, "restaurant": "Havna"},
            {"city": "", "is_active": True, "restaurant": None},
            {"city": "Nowhere", "is_active": True, "restaurant": "Nothing"},
        ],
        "venue_aliases": [
            {"raw_name": raw, "canonical": canonical}
            for raw, canonical in ALIASES.items()
        ],
        "occurrences": [
            _generate_occurrence(rng, seq)
            for seq in rng.sample(range(-5000, 5000), 3000)
        ],
        "feed_pages": [
            page
            for request_id in range(-5, 90)
            for page in _generate_responses(rng, request_id)
        ],
        "gazetteer": [
            {
                "address": f"{pick(VENUES)},{pick(city_names)},norway",
                "hit_rank": pick([1, 2]),
            }
            | {
                "lat": pick([pick(DECIMALS), "58.5", "61"]),
                "lon": pick([pick(DECIMALS), "7.25", "8"]),
            }
            for _ in range(90)
        ],
        "coordinate_lines": [
            {"line_no": 3 * index, "line": line}
            for index, line in enumerate(rng.sample(CSV_LINES * 2, 2 * len(CSV_LINES)))
        ],
    }


def _generate_occurrence(rng: Random, seq: int) -> dict:
    pick = rng.choice
    starts_on = pick(DAYS)
    return {
        "seq": seq,
        "snapshot": pick(SNAPSHOTS),
        "city": pick(CITIES),
        "event_category": pick(CATEGORIES),
        "location": pick(["Hall X", pick(VENUE_NAME_VARIANTS)]),
        "name": pick(NAMES),
        "start_date": pick(DAYS),
        "audience_type": pick([ADULT_AUDIENCE] * 3 + [FAMILY_AUDIENCE]),
        "latitude": pick(["59.9", pick(DECIMALS)]),
        "longitude": pick(["10.7", "10.7", pick(DECIMALS)]),
        "country": pick(["NO", "NO", "no", None]),
        "starts_at": starts_on
        and datetime.combine(
            starts_on, pick([time.min, time(23, 59, 59), time(23, 59, 59, 1)])
        ),
    }


def _generate_responses(rng: Random, request_id: int) -> list[dict]:
    pick = rng.choice
    snapshot = pick([date(2024, 1, 28), date(2024, 2, 1), date(2024, 7, 31)])
    request = {
        "request_id": request_id,
        "snapshot": snapshot,
        "window_start": snapshot,
        "city": pick(CITIES),
    }
    responses = []
    for page in [-1, 0, 1, 2, 3, 2**31 - 1]:
        totals = {
            "totalPages": pick([3] * 12 + [0, 1, 9, "3", 3.0, None]),
            "totalElements": pick([0, 6, 99, "9", None]),
        }
        payload = {
            "page": totals,
            "_embedded": {
                "events": [_generate_listing(rng) for _ in range(rng.randint(1, 9))]
            },
        }
        valid_body = json.dumps(payload, ensure_ascii=pick([True, False]))
        response = {
            "page": page,
            "status": pick([200] * 20 + [429, 500]),
            "body": pick(
                [valid_body] * 12
                + [pick(MALFORMED_BODIES), pick(MALFORMED_BODIES), pick(EMPTY_BODIES)]
            ),
            "fetched_at": datetime.combine(
                snapshot, pick([time(3, 0), time(3, 9, 59, 999999), time(3, 10)])
            ),
        }
        responses += [request | response] * pick([1] * 10 + [0, 2, 3])
    return responses


def _generate_listing(rng: Random) -> object:
    pick = rng.choice

    def corrupt(value: object) -> object:
        """Recursively drop keys or replace values with null, each with a small probability."""
        if isinstance(value, dict):
            value = {
                key: corrupt(child)
                for key, child in value.items()
                if rng.random() > 0.015
            }
        elif isinstance(value, list):
            value = [corrupt(child) for child in value]
        return value if rng.random() > 0.015 else None

    def make_list(factory) -> list:
        return [factory() for _ in range(pick([1] * 20 + [0, 2, 2]))]

    def make_venue() -> dict:
        coordinates = {
            "latitude": pick(["59.9", pick(DECIMALS)]),
            "longitude": pick(["10.7", pick(DECIMALS)]),
        }
        return {
            "name": pick(["Hall X", pick(VENUE_NAME_VARIANTS)]),
            "location": coordinates,
        }

    def make_classification() -> dict:
        return {
            "family": pick(["true", "True", "false", True, False, False, 1, ["true"]]),
            "segment": {"name": pick(CATEGORIES)},
        }

    invalid_date = pick(
        [
            "2024-02-30",
            "2024-3-1",
            "2024-03-01T10:00",
            " 2024-03-01",
            "2024-03-01\n",
            "0000-01-01",
            "",
        ]
    )
    return corrupt(
        {
            "name": pick(NAMES),
            "Name": pick([1.5, [[1], {"deep": {"deeper": []}}]]),
            "dates": {
                "start": {"localDate": pick([*map(str, DAYS[:-1]), invalid_date])}
            },
            "classifications": make_list(make_classification),
            "_embedded": {"venues": make_list(make_venue)},
        }
    )
