"""Small input tables dominated by edge-case values.

All data is synthetic, including the names, phone numbers and deliberately corrupted text.
"""

import json
import math
import random
from datetime import date, timedelta

from propstar.schemas import AMENITY_FLAGS, HISTORY_FLAGS, STATUS_FLAGS
from tests.support import utc

NAN, INF = math.nan, math.inf
FLAGS = (True, False, None)
CITIES = (
    "Hyderabad",
    "Hyderabad",
    "Hyderabad",
    " HYDERABAD ",
    "Hyderabad\xa0",
    "Bangalore",
    "Unknown",
    "",
    None,
)
LOCALITIES = (
    "Alpha",
    "Alpha",
    "Alpha",
    " alpha ",
    "ZEN-TECH park",
    "élan\tvale",
    "hyderabad",
    "Unknown",
    "",
    None,
)
BUILDERS = (
    "Acme",
    "Acme",
    " ACME ",
    "\N{EM SPACE}acme",
    'B "Prime", Sons',
    "line\r\nbreak\\",
    "unknown",
    "",
    None,
)
PRICE_TEXTS = (
    *[
        "₹76.75 L - 1.44 Cr",
        "₹40 L - 50 L",
        "1.2 - 1.5 Cr",
        "₹1.2\xa0Cr\xa0-\xa01.78\xa0Cr",
        ".5 Cr - 5. Cr",
    ]
    * 3,
    *(
        "₹85 L",
        "50 L -",
        "- 1 Cr",
        "2 Cr - 1 Cr",
        "1-2-3",
        "1.2.3 L - 2 Cr",
        "1.5 CR - 2 CR",
        "999 - 2k",
        "1000 - 2 K",
    ),
    *("1e5 - 2e5", "₹44,91,000 - ₹48,82,000", "1 - . Cr", "Ask", "-5", "-", "", None),
)
TIME_TEXTS = (
    *[
        "2024-02-29T10:00:00Z",
        "2019-12-31T23:59:59Z",
        "2025-08-01T00:00:00Z",
        " 2021-03-14T02:30:00Z ",
    ]
    * 2,
    *(
        "2023-02-29T10:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T10:00:00.120Z",
        "2024-01-01T10:00:00+05:30",
    ),
    *(
        "2024-1-1T10:00:00Z",
        "1500-03-01T00:00:00Z",
        "2024-01-01T10:00:00Z\n",
        "2024-01-01",
        "",
        None,
    ),
)
NUMBER_TEXTS = (
    *("1.005", "1.501", "1.504", " 12.9 ", "-3.7", "1e2", "3000000000"),
    *("1.2 km", "NaN", "1e999", "1d", "", None),
)
ROOM_TEXTS = (
    "2",
    " 3\t",
    "2.5",
    "-1.9",
    "+4",
    "2+",
    "2, 3",
    "two",
    "1e1",
    "2147483647",
    "2147483648",
    "",
    None,
)
FEATURES = {
    "Avg. Price": (
        "₹7.2 K/sq.ft",
        "₹6 K - 8 K/sq.ft",
        "4,493",
        "-5/x",
        "/",
        "On request",
        None,
    ),
    "avg. price": ("₹1 K/sq.ft",),
    "Possession Starts": (
        "Mar, 2026",
        " dEC, 2027 ",
        "Mar 2026",
        "March, 2026",
        "Mar, 26",
        "",
        None,
    ),
    "Sizes": (
        "1066 - 1999 sq.ft.",
        "1200 sq.ft",
        "150 - 300 sq.yd",
        "1,066-2e3",
        "1 -\t2 - 3",
        "9 Sq.Ft",
        "-",
        None,
    ),
    None: ("x",),
}
UNIT_LABELS = (
    *(
        "2 BHK Apartment",
        "2 bhk apartment",
        "2.5 BHK Builder Floor",
        "3 BHK",
        "3 BHK ",
        "2  BHK Villa",
        "BHK Villa",
    ),
    *(
        "BHK",
        " BHK",
        "Studio",
        "Studio ",
        "Studio Apartment",
        "Studio BHK",
        "1 BHK 2 BHK",
        "2BHK Duplex",
        "",
        None,
    ),
)
UNIT_RANGES = (
    "76.75 L - 1.44 Cr",
    "85 L",
    "1.2 - 1.5 Cr",
    "₹85 L",
    "5 Lakh",
    "50 L -",
    "\xa02Cr-3 L-4 L",
    "",
    None,
)
TAGS = (
    *(
        "RERA Approved",
        " Project ",
        "project",
        "Under Construction",
        "Ready to Move",
        "New Booking\t",
        None,
    ),
    *("Possession: Mar 2026", "x Possession: jAN 20271"),
    *("Possession: Q3 2027 Possession: Dec 2030", "Possession: soon"),
)
AMENITIES = (
    "Gym",
    " Gym ",
    "GYM",
    "Pool",
    "Lift",
    "Parking",
    "Gated Community",
    "S.T.P. `x`",
    "Café",
    "id",
    "",
    None,
)
SELLERS = (
    '{"name": " acme homes ", "type": "AGENT", "phone": {"partialValue": " 00XX "}, "isPaid": true}',
    '[{"name": "b\\u00e9", "isPaid": "FALSE"}, {"name": "c"}]',
    '{"name": 5, "type": {"a": 1}, "phone": "none", "isPaid": 1}',
    *(
        '{"Name": "x", "isPaid": " true"}',
        '[[{"name": "x"}]]',
        '[null, {"name": "x"}]',
        '{"name": "x"} trailing',
    ),
    *(
        "{'name': 'x'}",
        '{"name": "x"}]',
        '{"name": "x"',
        '"x"',
        "[]",
        "{}",
        "withheld",
        "",
        None,
    ),
)
DESCRIPTIONS = (
    "<p>Big  <b>flat</b></p>",
    "a<br>b &amp;\xa0c",
    "<a\nb> <<i>\v x < y",
    " తెలుగు\r\n",
    "<>",
    "",
    None,
)
MEASURE_TEXTS = (
    *("4,890", "5,100", "7000", "100", "1,00,000", "Rs. 500", "-7"),
    *("1,200 sq.ft.", "0", ".", "none", "", None),
)
RELATIVE_TIMES = (
    *(
        "1 month ago",
        "2 months ago",
        "13 Months ago",
        "1 year ago",
        "12 days ago",
        "11\xa0DAYS  ago",
        " 5 hours ago ",
    ),
    *(
        "90 seconds ago",
        "129450 minutes ago",
        "999 years ago",
        "2020 years ago",
        "2021 years ago",
        "-3 days ago",
    ),
    *(
        "99999999999999999999 days ago",
        "2 weeks ago",
        "a day ago",
        "1 day AGO",
        "1 day",
        " ",
        "",
        None,
    ),
)
CSV_FIELDS = (
    *("a", " b ", "17.5", "1e3", "n/a", "NaN"),
    *('"1,200"', '"q""q"', '"x\ny"', '""', "", "2021-05-28 23:00:00.000"),
)
TIMESTAMPS = (
    *(
        utc(2019, 12, 31, 23, 59),
        utc(2020, 1, 1),
        utc(2024, 3, 31, 23),
        utc(2024, 4, 1, 1),
        utc(2024, 12, 31, 23),
    ),
    *(
        utc(2025, 1, 1),
        utc(2025, 4, 2),
        utc(2025, 8, 1),
        utc(2030, 1, 1),
        utc(1969, 12, 31, 23),
        None,
    ),
)
RATES = (
    *[4000.0, 5000.0, 5000.0, 5200.5, 6100.0] * 3,
    100.0,
    1e5,
    1.005,
    99999999.996,
    0.0,
    -3.0,
    NAN,
    INF,
    None,
)
PRICES = (0, 4_000_000, 5_000_000, 5_000_001, 10_000_000, 10_000_001, 2**63 - 1, None)

# Locations around a city, on both sides of the antimeridian, at the pole and at the origin.
COORDINATES = (
    (17.4, 78.5),
    (17.4, 78.5),
    (17.4, 78.5),
    (-12.0, 179.996),
    (-12.0, -180.0),
    (89.996, 10.0),
    (0.0, -0.0),
)


class _RowGenerator:
    """Seeded random row generator for the input tables."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def maybe(self, value):
        return value if self.random.random() > 0.08 else None

    def several(self, factory, max_size: int = 4):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.random.randint(0, max_size))]
        )

    def listing_id(self, count: int):
        """Return a listing ID from a skewed distribution, with one hot key for about a third of the rows."""
        return self.pick(
            [
                "7",
                "7",
                "7",
                None,
                *(str(self.random.randrange(count)) for _ in range(5)),
                " 1",
            ]
        )

    def point(self) -> dict:
        if self.random.random() < 0.06:
            return {
                "latitude": self.pick((91.0, NAN, 17.4)),
                "longitude": self.pick((181.0, INF)),
            }
        lat, lon = (
            degrees + self.pick((0, 0.001, 0.002, 0.004))
            for degrees in self.pick(COORDINATES)
        )
        return {"latitude": lat, "longitude": lon}

    def feature(self) -> dict:
        label = self.pick(list(FEATURES))
        return {"label": label, "description": self.pick(FEATURES[label])}

    def details(self) -> dict:
        pick, list_of = self.pick, self.several
        block_types = (
            "Society Amenities",
            "society_amenities",
            " Society Amenities",
            "Flat Amenities",
            None,
        )
        return {
            "config": {
                "propertyConfig": list_of(
                    lambda: {"label": pick(UNIT_LABELS), "range": pick(UNIT_RANGES)}
                )
            },
            "amenities": list_of(
                lambda: {
                    "type": pick(block_types),
                    "data": list_of(lambda: pick(AMENITIES)),
                }
            ),
            "images": list_of(
                lambda: {
                    "type": pick(("property", "floorPlan", None)),
                    "images": list_of(lambda: {"src": pick("abc")}),
                }
            ),
            "brochure": self.maybe({"pdf": pick((" a.pdf ", "", None))}),
        }

    def document(self) -> dict:
        pick = self.pick
        nullable = self.maybe
        list_of = self.several
        places = {
            "city": CITIES,
            "locality": LOCALITIES,
            "region": LOCALITIES,
            "state": CITIES,
        }
        return {
            "id": self.listing_id(120),
            "name": pick(BUILDERS),
            "description": pick(DESCRIPTIONS),
            "posted_date": pick(TIME_TEXTS),
            "is_active_property": pick(FLAGS),
            "price_display_value": pick(PRICE_TEXTS),
            "emi": pick(("₹1 L", "", None)),
            "url": pick(("/p/1", "p/1", "https://x.example/p", "", None)),
            "image_url": pick(
                (
                    "https://img-a.example/version/version/img-a.example",
                    "img-aXexample",
                    "",
                    None,
                )
            ),
            "min_price": pick(
                (100.0, 100.0, 95.0, 96.0, 50.0, 0.0, 1e300, NAN, INF, None)
            ),
            "max_price": pick((2e7, 7.9, NAN, None)),
            "polygons_hash": nullable(
                {
                    level: nullable({"name": pick(names)})
                    for level, names in places.items()
                }
            ),
            "coords": pick(
                [
                    *[["17.1", " 78.1 "]] * 6,
                    ["17.1"],
                    [pick(NUMBER_TEXTS), pick(NUMBER_TEXTS)],
                    [],
                    None,
                ]
            ),
            "property_information": nullable(
                {
                    "area": pick(
                        (
                            "1066 sq.ft",
                            "1,066 sq.ft",
                            "sq.ft 900",
                            "about 1.2.3",
                            "",
                            None,
                        )
                    ),
                    "price": pick(PRICE_TEXTS),
                    "bedrooms": pick(ROOM_TEXTS),
                    "bathrooms": pick(ROOM_TEXTS),
                }
            ),
            "features": list_of(self.feature, 6),
            "property_tags": list_of(lambda: pick(TAGS)),
            "seller": pick(SELLERS),
            "near_by_places": list_of(
                lambda: {
                    "establishmentType": pick(("Hospital", " hospital ", "MALL", None)),
                    "name": pick(("H", " H", "h", None)),
                    "distance": pick(NUMBER_TEXTS),
                    "duration": pick(NUMBER_TEXTS),
                }
            ),
            "details": nullable(self.details()),
        }

    def record(self, record_id: int) -> dict:
        return self.document() | {
            "record_id": record_id,
            "crawl_date": date(2025, 5, 12)
            + timedelta(weeks=self.pick((0, 1, 2, 4, 7))),
            "scraped_at": self.maybe(
                utc(2025, 5, 10) + timedelta(hours=23 * self.random.randrange(12))
            ),
        }

    def delivery(self, feed_id: int) -> dict:
        scalars = (5, 1.5, "True", " 12.5 ", "[1, 2]", "NaN", True)
        wrong_type_values = (
            *scalars,
            [],
            [1, [2]],
            {"name": "x"},
            [{"name": "y"}],
            None,
        )
        document = self.document() | {"min_price": 7, "max_price": 7.5}
        for field in self.random.sample([*document, "ID", "tour"], 8):
            document[field] = self.pick(wrong_type_values)
        text = json.dumps(
            document, indent=self.pick((None, 1)), ensure_ascii=self.pick((True, False))
        )
        corrupt = (
            text[:-1],
            text + text,
            text + " x",
            text + "]",
            f"{text},{text}",
            f"[{text}]",
            "null",
            "7",
            "",
            None,
        )
        return {
            "feed_id": feed_id,
            "file_name": self.pick(("a.json", "b.json", "c.json")),
            "delivered_at": utc(2025, 5, 1 + feed_id % 9),
            "payload": self.pick(
                [text, f"\n {text}\n", "{}", text, self.pick(corrupt)]
            ),
        }

    def offer(self) -> dict:
        pick = self.pick
        return {
            "property_id": pick(
                [self.listing_id(200), str(self.random.randrange(200)), ""]
            ),
            "city_name": pick(CITIES),
            "locality_name": pick(LOCALITIES),
            "builder_name": pick(BUILDERS),
            "posted_on": pick(RELATIVE_TIMES),
            "property_type": pick(("Villa", " padded ", "unknown", "", None)),
            "no_of_bhk": pick(("3 BHK", "2.5 BHK", "Studio", "99999999999 BHK", None)),
            "remarks": pick(("", "long " * 50, None)),
            **(self.maybe(self.point()) or {}),
            **{
                measure: pick(MEASURE_TEXTS)
                for measure in ("price_per_unit_area", "size", "price")
            },
            **{
                flag: pick((" YES\xa0", "no", "TRUE", "0", "1", "1.0", "y", "", None))
                for flag in HISTORY_FLAGS
            },
        }

    def staged_record(self, file_no: int, record_no: int) -> dict:
        text = ",".join(
            self.pick(CSV_FIELDS) for _ in range(self.pick((12, 12, 12, 12, 11, 13)))
        )
        corrupt = (f'"{text}', f'x"{text}', f'"a"b{text}', f"{text}\n", "", None)
        return {
            "file_name": f"csv/{file_no}.csv",
            "record_no": record_no,
            "staged_at": utc(2025, 5, 1 + (file_no + record_no) % 20),
            "csv_text": self.pick([text, text, text, self.pick(corrupt)]),
        }

    def listing(self, listing_id: int) -> dict:
        pick = self.pick
        return self.point() | {
            "id": str(listing_id),
            "name": pick(("Sky View", "SKY-VIEW.", "Élan 2", "élan2", "--", "", None)),
            "city": pick(CITIES),
            "locality": pick(LOCALITIES),
            "region": pick(("North", "Unknown", None)),
            "state": pick(("South", None)),
            "bedrooms": pick((-1, 0, 2, 2, 3)),
            "bathrooms": 2,
            "brochure_url": pick([*[""] * 6, f"{self.random.randrange(12)}.pdf"]),
            "image_url": "",
            "description_clean": "",
            "currency": pick(("USD", "", None)),
            "seller_name": pick(BUILDERS),
            "seller_type": pick(("Agent", "Unknown", None)),
            "seller_phone": pick(("00XX", None)),
            "min_price": pick(PRICES),
            "max_price": pick(PRICES),
            "min_price_val": 1.0,
            "max_price_val": 2.0,
            "posted_date": pick(TIMESTAMPS),
            "possession_date": pick(
                (date(2025, 6, 30), date(2025, 7, 1), date(2027, 2, 1), None)
            ),
            **{
                flag: pick(FLAGS)
                for flag in (
                    "is_active_property",
                    "is_most_contacted",
                    "seller_is_paid",
                )
            },
            **{
                measure: pick(RATES)
                for measure in (
                    "avg_price_per_sqft",
                    "property_price",
                    "min_size",
                    "max_size",
                )
            },
        }

    def configuration(self) -> dict:
        spellings = (
            "2 BHK",
            " 2 bhk ",
            "2bhk",
            "2.5 -_BHK",
            "2.5 BHK",
            "1 BHK",
            "big STUDIO",
            "3 bhk x",
        )
        config_types = (*spellings, "Unknown", "", None)
        categories = (
            "Apartment",
            " APARTMENT",
            "duplex",
            "Duplex ",
            "VILLAMENT",
            "Builder Floor",
            "Hut",
            "",
            None,
        )
        prices = (76.7, 100.0, 100.5, 0.0, -0.0, NAN, INF, None)
        return {
            "id": self.listing_id(170),
            "config_type": self.pick(config_types),
            "config_category": self.pick(categories),
            "min_price_lakhs": self.pick(prices),
            "max_price_lakhs": self.pick(prices),
        }

    def places(self, count: int) -> list[dict]:
        types = (
            "hospital",
            "Hospital",
            "school",
            "metro station",
            "Mall",
            "bank",
            "park",
            None,
        )
        distances = (
            0.0,
            1.0,
            1.005,
            2.0,
            3.0,
            5.0,
            10.0,
            10.01,
            999.994,
            999.995,
            -1.0,
            -2000.0,
            NAN,
            INF,
            None,
        )
        pick = self.pick
        records = (
            (self.listing_id(170), pick(types), pick(("A", "B", None)), pick(distances))
            for _ in range(count)
        )
        columns = ("id", "place_type", "place_name", "distance_km")
        return [
            dict(zip(columns, place), travel_time_min=-1)
            for place in dict.fromkeys(records)
        ]

    def flag_rows(self, flags: tuple[str, ...], values: tuple) -> list[dict]:
        ids = [None, *map(str, self.random.sample(range(170), 130))]
        return [
            {"id": key, **{flag: self.pick(values) for flag in flags}} for key in ids
        ]

    def with_copies(self, records: list[dict]) -> list[dict]:
        return records + self.random.choices(records, k=len(records) // 4)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    gen = _RowGenerator(seed)
    row_counts = (1, 30, 90)
    staged = [
        gen.staged_record(file_no, n)
        for file_no, count in enumerate(row_counts)
        for n in range(1, count + 1)
    ]
    return {
        "raw_listings": [
            gen.record(record_id) for record_id in gen.random.sample(range(1_000), 500)
        ],
        "listing_feed": [gen.delivery(feed_id) for feed_id in range(200)],
        "history_listings": gen.with_copies([gen.offer() for _ in range(600)]),
        "staged_history": gen.with_copies(staged),
        "silver_properties": [gen.listing(listing_id) for listing_id in range(150)],
        "silver_configurations": gen.with_copies(
            [gen.configuration() for _ in range(300)]
        ),
        "silver_status": gen.flag_rows(STATUS_FLAGS, FLAGS),
        "silver_amenities": gen.flag_rows(AMENITY_FLAGS, (True, True, False)),
        "silver_nearby_places": gen.places(700),
        "known_cities": [
            {"city_key": key, "city_name": name}
            for key, name in enumerate(CITIES[2:-1], start=1)
        ],
        "known_localities": [
            {"locality_key": key, "locality_name": name, "city_key": key % 4}
            for key, name in (
                (999, " ALPHA"),
                (1001, "alpha"),
                (5, "unknown"),
                (9, "Zen-Tech Park"),
            )
        ],
        "known_builders": [
            {
                "builder_key": key,
                "builder_name": name,
                "builder_type": "Agent",
                "is_paid_seller": False,
            }
            for key, name in ((996, "Acme"), (40, "acme "), (41, "Acme"), (3, ""))
        ],
    }
