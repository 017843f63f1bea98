"""Generators for a small, fully synthetic test dataset with a high rate of edge cases.

Values are drawn from short lists, so ties, duplicates and exact boundary values are frequent.
The data is also skewed: one hot listing key accounts for a third of the rows.
"""

from __future__ import annotations

import csv
import io
import json
import math
from datetime import date, datetime, timedelta
from random import Random

from parcelflow.feeds import FEEDS, LISTINGS, Feed, column_name

BAD_NUMBERS = (
    None,
    "",
    " ",
    "0",
    "-0.0",
    "-7",
    "1,200",
    "12d",
    "NaN",
    "0x1p3",
    "5\n",
    "inf",
)
BAD_DATES = (
    None,
    "",
    "2024",
    "01/05/2024",
    "2024-02-30",
    "2024-1-5",
    "2024-03-01 24:00:00",
)
EXTREME_DATES = ("0001-01-02", "1500-02-28 12:00:00", "9999-12-30")
TIMES_OF_DAY = ("", "", "", " 02:30:00", "T18:00:00.250Z", " ")
ADDRESSES = (
    None,
    "",
    " ",
    "1 Elm St",
    " 1  ELM\tst ",
    '2 "Oak", Ave',
    "3 Back\\slash\\",
    "4 Two\r\nLines",
    "5 Cañada Rd",
    *(f"{number} Pine Ct" for number in range(40)),
)
OFFICES = (
    None,
    "",
    " ",
    "Río Homes",
    "Ri\u0301o Homes",
    "RÍO  homes ",
    "Rio Homes",
    "Zed",
    "zed",
)
STATUSES = (
    None,
    "Active",
    "Active",
    "Closed",
    "Closed",
    "closed",
    "Expired",
    "Withdrawn",
)


def _make_record(rng: Random) -> dict[str, str | None]:
    def random_number(low: int, high: int, step: float = 1) -> str | None:
        if rng.random() < 0.12:
            return rng.choice(BAD_NUMBERS)
        value = rng.randint(low, high) * step * rng.choice([1] * 15 + [9])
        return rng.choice(["{}", "{:.1f}", " {} ", "{:.5E}"]).format(value)

    def random_timestamp(day: date) -> str | None:
        if rng.random() < 0.1:
            return rng.choice(BAD_DATES + EXTREME_DATES)
        return day.isoformat() + rng.choice(TIMES_OF_DAY)

    def random_coordinate(origin: float) -> str | None:
        if rng.random() < 0.08:
            return rng.choice([None, "0", "118", "north", "inf"])
        return str(origin + rng.randint(-2, 14) / 128)

    listing_date = rng.choice([date(2023, 11, 1), date(2024, 11, 1), date(2026, 1, 1)])
    listing_date += timedelta(rng.randint(0, 160))
    purchase_date = listing_date + timedelta(rng.randint(-3, 40))
    return {
        "listing_key": rng.choice(
            ["hot"] * 3 + [None] + [f"k{rng.randint(0, 250)}"] * 5
        ),
        "property_type": rng.choice(
            ["Residential"] * 12 + ["residential", "Land", None]
        ),
        "property_sub_type": rng.choice(["House", "House", "Condo", "", None]),
        "mls_status": rng.choice(STATUSES),
        "listing_contract_date": random_timestamp(listing_date),
        "purchase_contract_date": random_timestamp(purchase_date),
        "close_date": random_timestamp(purchase_date + timedelta(rng.randint(-3, 40))),
        "contract_status_change_date": random_timestamp(purchase_date),
        "original_list_price": random_number(8, 16, 50_000),
        "list_price": random_number(8, 10, 50_000),
        "close_price": random_number(8, 16, 50_000),
        "living_area": random_number(8, 30, 100),
        "days_on_market": random_number(0, 95),
        "bedrooms_total": random_number(0, 5),
        "bathrooms_total_integer": random_number(0, 4),
        "longitude": random_coordinate(-118),
        "latitude": random_coordinate(34),
        "unparsed_address": rng.choice(ADDRESSES),
        "postal_code": rng.choice(["01234", "01234", "01234-5678", "", None]),
        "city": rng.choice(["Ash", "ash", None]),
        "county_or_parish": rng.choice(["North", "North", "South", "north", "", None]),
        "list_office_name": rng.choice(OFFICES),
        "buyer_office_name": rng.choice(OFFICES),
        "list_agent_full_name": rng.choice(["Agent A", "Agent B", "agent a", None]),
    }


def _make_pulls(rng: Random, feed: Feed) -> list[dict]:
    rows = []
    for row_id in rng.sample(range(10_000), 600):
        record = _make_record(rng)
        for column in map(column_name, feed.repeated_fields):
            record[f"{column}_1"] = rng.choice([record.get(column), "other", None])
        rows.append(
            {
                "row_id": row_id,
                "file_month": rng.choice(
                    ["202412", "202501", "202503", "202601", "202605"]
                ),
                "loaded_at": datetime(2026, 3, 8) + timedelta(hours=rng.randint(0, 90)),
                **record,
            }
        )
    return rows


def _make_pages(rng: Random) -> list[dict]:
    pages = []
    for page_id in range(48):
        feed, page_no = FEEDS[page_id // 3 % 2], page_id % 3 + 1
        records = [_make_record(rng) for _ in range(rng.randint(0, 12))]
        values = [
            {field: record.get(column_name(field)) for field in feed.fields}
            | {
                "ListPrice": rng.choice([450000, 1.25]),
                "NewConstructionYN": False,
                "Media": [1],
            }
            for record in records
        ]
        next_link = (
            {"@odata.nextLink": "next"} if page_no < 3 or rng.random() < 0.2 else {}
        )
        body = json.dumps({"value": values, **next_link}, indent=rng.choice([None, 1]))
        # These response bodies are intentionally malformed.
        malformed_bodies = [None, body[:-1], body + " x", f"[{body}]", "{}", "null"]
        pages.append(
            {
                "page_id": page_id,
                "run_id": page_id // 3,
                "feed": feed.name,
                "request_month": "202605",
                "page_no": page_no + (rng.random() < 0.05),
                "fetched_at": datetime(2026, 3, 8)
                + timedelta(hours=rng.randint(0, 90)),
                "http_status": rng.choice([200] * 15 + [500]),
                "body_json": (
                    malformed_bodies[page_id // 8] if page_id % 8 == 0 else body
                ),
            }
        )
    return pages + rng.sample(pages, 10)


def _csv_line(cells: list[str | None]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def _make_files(rng: Random) -> tuple[list[dict], list[dict]]:
    name_templates = (
        "{}202401.csv",
        "{}202401_filled.csv",
        "{}202402_filled.csv",
        "{}2024-03.csv",
        "{}202403.csv",
        "{}202404 (1).csv",
        "{}202605.csv",
        "{}202606.csv",
        "old/{}202405.csv",
        "{}202406.csv.bak",
        "{} [a+b] 202407.csv",
    )
    files, lines = [], []
    for feed in FEEDS:
        for template in name_templates:
            header = rng.sample(feed.fields, len(feed.fields) - 3)
            header += LISTINGS.repeated_fields if feed is LISTINGS else ["Extra"]
            files.append(
                {
                    "file_id": len(files),
                    "file_name": template.format(feed.file_stem),
                    "header_line": ",".join(header),
                }
            )
            for _ in range(0 if "202605" in template else 30):
                record = _make_record(rng)
                cells = [record.get(column_name(field), "NA") for field in header]
                cells = rng.choice([cells] * 9 + [cells[:30], [*cells, "surplus"], []])
                line = {"file_id": len(files) - 1, "csv_line": _csv_line(cells)}
                lines.append({"line_id": len(lines), **line})
    return files, lines


def _ring(*vertices: tuple[int, int]) -> list[list[float]]:
    return [[-118 + x / 128, 34 + y / 128] for x, y in (*vertices, vertices[0])]


def _square(low: int, high: int) -> list[list[float]]:
    return _ring((low, low), (high, low), (high, high), (low, high))


def _polygon(*rings: list) -> dict:
    return {"type": "Polygon", "coordinates": list(rings)}


def _multipolygon(*exterior_rings: list) -> dict:
    return {"type": "MultiPolygon", "coordinates": [[ring] for ring in exterior_rings]}


SHAPES = (
    ("Holed", "Unified", _polygon(_square(0, 8), _square(2, 4))),
    ("Two", "Unified", _multipolygon(_square(6, 9), _square(10, 13))),
    (None, "Unified", _polygon(_ring((8, 0), (8, 6), (14, 0)))),
    ("Diamond", "High", _polygon(_ring((6, 0), (12, 6), (6, 12), (0, 6)))),
    ("Low", "Elementary", _polygon(_square(-1, 5))),
    ("Untyped", None, _polygon(_square(3, 12))),
    ("Shapeless", "Unified", None),
)


def _to_web_mercator(coordinates: list) -> list:
    """Project to Web Mercator, offset by 100 m so rounding cannot move an edge across a point."""
    if isinstance(coordinates[0], list):
        return [_to_web_mercator(part) for part in coordinates]
    longitude, latitude = map(math.radians, coordinates)
    return [6378137 * longitude + 100, 6378137 * math.asinh(math.tan(latitude)) + 100]


def make_boundary_document(
    name_property: str = "DistrictName", crs: str | None = None
) -> str:
    features = []
    for name, district_type, geometry in SHAPES:
        if geometry and crs and crs.endswith("3857"):
            geometry = {
                **geometry,
                "coordinates": _to_web_mercator(geometry["coordinates"]),
            }
        properties = {name_property: name, "DistrictType": district_type, "Pupils": 12}
        features.append(
            {"type": "Feature", "properties": properties, "geometry": geometry}
        )
    crs_member = {"crs": {"type": "name", "properties": {"name": crs}}} if crs else {}
    return json.dumps(
        {"type": "FeatureCollection", **crs_member, "features": features}, indent=1
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    files, lines = _make_files(rng)
    districts = [
        (name, kind, geometry and json.dumps(geometry))
        for name, kind, geometry in SHAPES
    ]
    districts.append(("Cut off", "Unified", districts[0][2][:-30]))
    weeks = (date(2023, 11, 2) + timedelta(weeks=week) for week in range(125))
    rate_overrides = {(2024, 2): None, (2025, 1): 0.0}
    return {
        **{feed.table: _make_pulls(rng, feed) for feed in FEEDS},
        "feed_pages": _make_pages(rng),
        "monthly_files": files,
        "monthly_file_rows": lines,
        "mortgage_rates": [
            {
                "observation_date": week,
                "rate_pct": rate_overrides.get(
                    (week.year, week.month), rng.randint(40, 60) / 8
                ),
            }
            for week in weeks
        ],
        "school_districts": [
            {
                "district_id": n,
                "district_name": name,
                "district_type": kind,
                "geometry_json": text,
            }
            for n, (name, kind, text) in enumerate(districts, start=1)
        ],
        "boundary_files": [
            {"file_name": "plain.geojson", "geojson": make_boundary_document("Title")},
            {
                "file_name": "degrees.geojson",
                "geojson": make_boundary_document(crs="OGC:1.3:CRS84"),
            },
            {
                "file_name": "metres.geojson",
                "geojson": make_boundary_document(crs="EPSG:3857"),
            },
        ],
    }
