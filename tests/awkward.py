"""A synthetic test extract with a high density of edge cases.

Trips cluster around midnight and daylight-saving transitions, values fall on every boundary, any
column may be null, and duplicates of a single trip make up a third of all rows.
"""

import math
import random
from datetime import datetime, timedelta

from cabstar.schemas import CHARGES, DROPOFF, PICKUP, TRIP
from tests.support import EXTRACT_SCHEMAS, make_fact_row, trip

HOT_TIMESTAMPS = [
    datetime(2022, 3, 13, 2, 0),
    datetime(2022, 11, 6, 1, 0),
    datetime(2022, 12, 31, 23, 30),
    datetime(2023, 3, 12, 2, 0),
    datetime(2023, 3, 18, 23, 0),
]
INGESTION_TIMES = {
    (2022, 3): [
        datetime(2022, 7, 2),
        datetime(2022, 7, 2, 0, 0, 0, 1),
        datetime(2022, 4, 2),
    ],
    (2022, 11): [datetime(2022, 7, 1)],
}
EDGE_CASE_NUMBERS = [0.0, -0.0, -4.5, math.nan, math.inf, -math.inf]
DURATIONS = [59.999999, 60, 300, 600, 900, 1800.5, 3600, 10800, 10800.000001]
INVALID_DURATIONS = [0, -0.5, -300, 86400, 93784]
ZONE_IDS = [1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 99]

ZONES = [
    (1, "North", "Field", "Airfield"),
    (2, "North", "Twin", "Inner Ring"),
    (3, "north", "Twin", "Airfield"),
    (4, None, None, None),
    (5, "n/a", "NULL", "airfield"),
    (6, " Süd ", 'The "Docks", Lower', "Outer Ring"),
    (7, "Quiet", "No trips", "Outer Ring"),
    (2**40, "Far", "Beyond 32 bits", "Airfield"),
]

# Synthetic CSV lines, deliberately malformed.
ZONE_LINES = [
    "8,a header,that looks like,a zone",
    '1,"North","Old name","Airfield"',
    '" 001 ",North,Field,Airfield',
    '2,"North","Twin",""',
    "4,,,",
    '6," Süd ","The ""Docks"", Lower","Outer Ring"',
    r"9, spaced ,back\slash,#NULL",
    '10,"ends in \\","""",n/a',
    '11,"cut","short","Outer',
    "12,too,few",
    "13,far,too,many,fields",
    "2147483647,the,largest,id",
    "2147483648,too,large,id",
    "１４,full,width,digits",
    "1.0,no,whole,number",
    ",no,id,at all",
    "",
]

INVALID_FILE_NAMES = [
    "tripdata_2023-13.parquet",
    "tripdata_2023-3.parquet",
    "TRIPDATA_2023-03.parquet",
    "tripdata_2023-03.parquet\n",
    "tripdata_２０２３-03.parquet",
    "tripdata_2023-03xparquet",
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    bronze = [_random_trip(rng) for _ in range(1500)]
    bronze += [_negate_amounts(rng.choice(bronze[:60])) for _ in range(60)]
    bronze += [{**row, "year": 2023, "month": 3} for row in bronze[:40]]
    bronze += [trip(HOT_TIMESTAMPS[3], month=3)] * 800
    rng.shuffle(bronze)
    return {
        "bronze_trips": bronze,
        "landing_trips": _generate_landing_rows(rng, bronze),
        "landing_legacy": _generate_legacy_rows(rng),
        "gold_trips": _generate_gold_rows(rng),
        "zone_lookup": [
            dict(zip(EXTRACT_SCHEMAS["zone_lookup"], zone)) for zone in ZONES
        ],
        "zone_csv_lines": [
            {"line_no": 10 * index - 5, "line_text": text}
            for index, text in enumerate(ZONE_LINES)
        ],
        "bucket_objects": _generate_object_listing(rng),
    }


def _maybe_edge_case(rng, default, edge_cases, probability=0.06):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_trip(rng):
    hot_ts = rng.choice(HOT_TIMESTAMPS)
    ts = hot_ts + timedelta(
        minutes=5 * rng.randint(-30, 30), microseconds=rng.choice([0, 0, 0, 1])
    )
    offsets = [timedelta(365), timedelta(-390), timedelta(hours=8.5)]
    ts = _maybe_edge_case(
        rng, ts, [ts.replace(year=2003), *(ts + offset for offset in offsets)]
    )
    ingestion_times = INGESTION_TIMES.get(
        (hot_ts.year, hot_ts.month), [hot_ts + timedelta(40)]
    )
    edge_case_counts = [0.5, -1.9, 2**31 - 0.5, 2.0**31, 1e30, *EDGE_CASE_NUMBERS]
    row = trip(
        ts,
        rng.choice(DURATIONS + INVALID_DURATIONS),
        vendorid=_maybe_edge_case(rng, rng.choice([1, 2]), [2**31, -(2**31)]),
        passenger_count=_maybe_edge_case(rng, 1.0, edge_case_counts, 0.2),
        trip_distance=_maybe_edge_case(
            rng, rng.choice([0.5, 1.0, 2.25, 20.0, 100.0, 100.5]), EDGE_CASE_NUMBERS
        ),
        ratecodeid=_maybe_edge_case(
            rng, 1.0, [1.5, 2.0, 1e10, *EDGE_CASE_NUMBERS], 0.15
        ),
        store_and_fwd_flag=_maybe_edge_case(
            rng, rng.choice("YN"), ["y", " Y", "", "Ｙ"], 0.15
        ),
        pulocationid=rng.choice(ZONE_IDS),
        dolocationid=rng.choice(ZONE_IDS),
        payment_type=rng.choice([0, 1, 1, 2]),
        fare_amount=_maybe_edge_case(
            rng, rng.choice([9.5, 10.0, 10.1, 10.2, 11.0]), [900.0, *EDGE_CASE_NUMBERS]
        ),
        tip_amount=_maybe_edge_case(rng, rng.choice([0.0, 2.0]), EDGE_CASE_NUMBERS),
        airport_fee=_maybe_edge_case(rng, rng.choice([0.0, 1.75]), EDGE_CASE_NUMBERS),
        ingestion_timestamp=rng.choice(ingestion_times),
        year=hot_ts.year,
        month=hot_ts.month,
    )
    discrepancy = rng.choice([0, 0, 0.004, 0.005, -0.005, 3])
    total_amount = round(sum(row[name] for name in CHARGES) + discrepancy, 3)
    row["total_amount"] = _maybe_edge_case(rng, total_amount, EDGE_CASE_NUMBERS)
    return row | {name: None for name in TRIP if rng.random() < 0.03}


def _negate_amounts(row):
    return row | {
        name: -row[name] for name in (*CHARGES, "total_amount") if row[name] is not None
    }


def _generate_landing_rows(rng, bronze):
    def to_landing_row(row, file_name):
        counts = {
            key: 3
            for key in ("passenger_count", "ratecodeid")
            if row[key] not in (None, 1)
        }
        vendor = row["vendorid"] and row["vendorid"] % 5
        return row | counts | {"file_name": file_name, "vendorid": vendor}

    march = [row for row in bronze if (row["year"], row["month"]) == (2023, 3)]
    reissued = [
        row | {"tip_amount": _maybe_edge_case(rng, row["tip_amount"], [9.0])}
        for row in march[::2]
    ]
    new_rows = [
        _random_trip(rng) | {"payment_type": _maybe_edge_case(rng, 1, [2**33])}
        for _ in range(80)
    ]
    return [
        *(to_landing_row(row, "tripdata_2023-03.parquet") for row in reissued),
        *(to_landing_row(row, "tripdata_2024-02.parquet") for row in new_rows),
        to_landing_row(trip(trip_distance=0.0), "tripdata_2022-11.parquet"),
        *(to_landing_row(trip(), name) for name in INVALID_FILE_NAMES),
    ]


def _generate_legacy_rows(rng):
    file_names = [
        "tripdata_2021-06.parquet",
        "tripdata_2024-02.parquet",
        INVALID_FILE_NAMES[0],
    ]
    rows = [
        _random_trip(rng) | {"file_name": rng.choice(file_names)} for _ in range(120)
    ]
    return [
        row | {"dolocationid": _maybe_edge_case(rng, row["dolocationid"], [2**32 + 1])}
        for row in rows
    ]


def _generate_gold_rows(rng):
    ids = [0, 1, 2, -3, 2**62, -(2**63), *range(100, 400)]
    edge_case_strings = [None, "", "x" * 21, "🚕" * 20, "x "]
    rows = []
    for year, month in [(2021, 11), (2021, 12), (2022, 3)]:
        for trip_id in [*ids[:6], *rng.sample(ids[6:], 70)]:
            source = _random_trip(rng)
            rows.append(
                make_fact_row(
                    trip_id,
                    vendor_id=source["vendorid"],
                    pickup_time=source[PICKUP],
                    dropoff_time=source[DROPOFF],
                    total_time_travel=_maybe_edge_case(
                        rng, "00:10:00", edge_case_strings, 0.3
                    ),
                    store_fwd_bool=rng.choice([True, False, None]),
                    pickup_location_id=source["pulocationid"],
                    dropoff_location_id=source["dolocationid"],
                    fare_amount=source["fare_amount"],
                    total_amount=_maybe_edge_case(rng, 12.5, [math.nan, math.inf]),
                    year=year,
                    month=month,
                )
            )
    return rows


def _generate_object_listing(rng):
    tables = ["bronze/cab/trip_data", "gold/cab/fact_trip"] * 4
    similar_prefixes = [
        "gold/cab/trip_data",
        "Bronze/cab/trip_data",
        "gold/cab/fact_trip_old",
    ]
    tables += [*similar_prefixes, "landing/cab"]
    templates = ["part-{}.parquet"] * 5
    templates += ["_{}.parquet", ".{}.parquet", "{}.parquet.crc", "deeper/{}.parquet"]
    months = ["03", "3", "04", "11", "12", "13", "00", "003"]
    paths = ["landing/cab/", "landing/cab", "bronze/cab/zones/list.csv"]
    for index in range(150):
        table = rng.choice(tables)
        year = rng.choice([2021, 2022, 22])
        month = rng.choice(months)
        paths.append(
            f"{table}/year={year}/month={month}/{rng.choice(templates).format(index)}"
        )
    cutoff = datetime(2022, 7, 2)
    epsilon = timedelta(microseconds=1)
    times = [
        cutoff,
        cutoff + epsilon,
        cutoff - timedelta(40),
        datetime(2027, 7, 1) + epsilon,
    ]
    sizes = [0, 5, 2**24 - 1, 2**24, 2**33]
    return [
        {
            "object_path": path,
            "size_bytes": rng.choice(sizes),
            "created_at": rng.choice(times),
        }
        for path in paths
    ]
