"""Small test tables with a high density of edge cases. All data is synthetic.

The readings span a leap day, a month end and the start of daylight saving time in the session time
zone. They use few accounts and values, so ties, duplicates and runs of equal values are common.
"""

import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

HEADER = "Account_ID\tdate\ttime\tkwh\tpeak_kwh"
FILES = {
    "a.csv": HEADER,
    "north/a.csv": HEADER,
    "north/b [2] {x,y} 50%+é.csv": HEADER,
    "south/k=v.csv": "id\tday\tclock\tnet_kwh\tpeak",
    "south/upper.csv": HEADER.upper(),
    "south/deep/c.csv": HEADER,
    "south/d.CSV": HEADER,
}
ACCOUNTS = ["001", "002", " 002", "010", "011", "é12", "999"]
BAD_NUMBERS = [
    None,
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "1,5",
    "1d",
    "0x1p3",
    " ",
    '"2',
    "٣",
]
EDGE_CASE_NUMBERS = ["-0.0", "0", " 1.50 ", "1.5", "+2E0", ".5", "-3.25", "640"]
BAD_DATES = [
    None,
    "02/30/24",
    "13/01/24",
    "2024-03-01",
    "03/01/1924",
    "3/1/024",
    "date",
    " ",
]
BAD_TIMES = [None, "24:00:00", "10:60:00", "10:00:60", "10:00", "10:00:00.5", "time"]
NAICS = ["111", "111", "222", "333", "444", " 111", "000", None]
ADDRESSES = [
    "1 A ST, FRESNO CA 93721-1234",
    "1  a st, fresno ca 93721-1234 ",
    '"9 CAMINO RD", CARMEL CA 93923',
    "2 CAÑADA CT, ORANGE CA92701",
    "2 cañada ct, orange ca92701",
    "3 B ST, TWIN CA 90002",
    "4 C ST, LOST CA 90003",
    "5 D ST, AWAY CA 90004",
    "6 E ST, NOCODE CA 90005",
    "7 F ST, RENO NV 89501-1",
    "# 8 G ST \\, FRESNO CA",
    "93721",
    "CA",
    "UNKNOWN",
    None,
]
LOOKUPS = {
    "industry_codes": (
        "naics naics_description major_sector naics_category naics_ab1",
        [
            ("111", 'Cafés and "quick" eateries', "Commercial", "Eateries", "C1"),
            ("222", " Mills ", "Industrial", None, "I1"),
            ("222", "Farms", "Agricultural", "Crops", "A1"),
            ("333", "Homes", "Residential", "Homes", "R1"),
            ("333", "Homes", "Residential", "Homes", "R1"),
            ("444", None, None, None, None),
            (None, "Nothing", "Lighting", "None", "N1"),
        ],
    ),
    "zip_areas": (
        "zip county electric_utility_service_area",
        [
            ("93721", "Fresno", "North"),
            ("93923", "Fresno", None),
            ("92701", "Orange", "South"),
            ("90002", "Orange", "South"),
            ("90002", "Fresno", "North"),
            ("90003", "FRESNO", "North"),
            ("90004", "Washoe", "East"),
            ("90005", "Peñón", "North"),
            (None, "Fresno", "North"),
        ],
    ),
    "county_codes": (
        "county_name fips_county state_name",
        [
            ("Fresno", "6019000", "California"),
            ("Orange", "6059000", "California"),
            ("Orange", "6059000", "California"),
            ("Orange", "12095000", "Florida"),
            ("Washoe", "3203100", None),
            ("Peñón", None, "California"),
        ],
    ),
}
_COLUMN_TYPES = {
    "received_at": pa.timestamp("us"),
    "modified_at": pa.timestamp("us"),
    "extract_date": pa.date32(),
    "holiday_no": pa.int64(),
}


def write_tables(folder: Path, seed: int = 1) -> None:
    """Write all eleven tables as Parquet files."""
    rng = random.Random(seed)
    raw_columns = "account_id read_date read_time kwh peak_kwh"
    tables = {
        "meter_readings": (
            f"source_file {raw_columns} received_at",
            _make_meter_readings(rng),
        ),
        "landing_files": (
            "source_file header_line modified_at",
            _make_landing_files(rng),
        ),
        "archived_readings": (f"{raw_columns} status", _make_archived_readings(rng)),
        "customer_accounts": (
            "account_id service_address naics feed extract_date",
            _make_customers(rng),
        ),
        "filings_north": (
            "filing_year filing_month county_code naics kwh",
            _make_filings(rng),
        ),
        "filings_south": ("yr mo county_no naics_code sales_kwh", _make_filings(rng)),
        "audit_log": (
            "log_file source_file destination_file file_size rows_read run_time",
            _make_audit_log(rng),
        ),
        "holiday_calendar": ("holiday_no holiday_date day_name", _make_holidays()),
        **LOOKUPS,
    }
    for name, (columns, rows) in tables.items():
        schema = pa.schema(
            {
                column: _COLUMN_TYPES.get(column, pa.string())
                for column in columns.split()
            }
        )
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rng.sample(rows, len(rows))
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )


def _random_number_text(rng: random.Random) -> str | None:
    return rng.choice(BAD_NUMBERS if rng.random() < 0.15 else EDGE_CASE_NUMBERS)


def _make_raw_fields(
    rng: random.Random, account: str, ts: datetime, kwh: str | None
) -> tuple:
    read_date = rng.choice(
        [f"{ts:%m/%d/%y}", f" {ts:%m/%d/%Y}", f"{ts.month}/{ts.day}/{ts:%y}"]
    )
    read_time = rng.choice([f"{ts:%H:%M:%S}", f"{ts.hour}:{ts.minute}:{ts.second} "])
    fields = [account, read_date, read_time]
    if rng.random() < 0.03:
        index, invalid_values = rng.choice(
            [(0, [None, "  "]), (1, BAD_DATES), (2, BAD_TIMES)]
        )
        fields[index] = rng.choice(invalid_values)
    return *fields, kwh, _random_number_text(rng)


def _make_meter_readings(rng: random.Random) -> list[tuple]:
    midnights = [
        datetime(2024, 1, 26) + timedelta(n) for n in (*range(9), *range(32, 48))
    ]
    rows = []
    for file, account in rng.sample(
        list(product([*FILES, "unlisted/e.csv"], ACCOUNTS)), 24
    ):
        offset = timedelta(seconds=rng.choice([0, 0, 0, 420, 299]))
        start_index = rng.randrange(len(midnights) - 4)
        for midnight in midnights[start_index : start_index + rng.choice([4, 12])]:
            stuck_kwh = rng.choice([None, None, "0", "1.5"])
            for step in range(-6, 13):
                ts = midnight + offset + timedelta(minutes=15 * step)
                ts += timedelta(
                    seconds=rng.choice([299, 300, 301]) if rng.random() < 0.03 else 0
                )
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
                    delay_hours = rng.choice([-30, 6, 6, 6, 6, 48, 168, 400])
                    received_at = rng.choice([midnight, ts]) + timedelta(
                        hours=delay_hours
                    )
                    received_at += timedelta(microseconds=rng.choice([0, 0, 1, -1]))
                    fields = _make_raw_fields(
                        rng, account, ts, stuck_kwh or _random_number_text(rng)
                    )
                    rows.append((file, *fields, received_at))
    received_at = datetime(2024, 2, 1)
    for file in [*FILES, "north/invalid.csv"]:
        rows += [
            (file, *HEADER.split("\t"), received_at),
            (file, *[None] * 5, received_at),
        ]
    return rows + rows[:40]


def _make_landing_files(rng: random.Random) -> list[tuple]:
    files = FILES | {
        "north/invalid.csv": HEADER,
        "north/bare.csv": HEADER,
        "notes.csv": "Notes",
    }
    mtimes = [datetime(2024, 3, 1, 12, 0, 0, micros) for micros in (0, 1)] + [
        datetime(2024, 1, 1)
    ]
    return [(file, header, rng.choice(mtimes)) for file, header in files.items()]


def _make_archived_readings(rng: random.Random) -> list[tuple]:
    rows = [(*HEADER.split("\t"), "status"), (None,) * 6]
    for _ in range(300):
        ts = datetime(2023, 10, 25) + timedelta(hours=rng.randrange(24 * 130))
        fields = _make_raw_fields(
            rng, rng.choice([*ACCOUNTS, "777", "888"]), ts, _random_number_text(rng)
        )
        rows.append((*fields, rng.choice(["N", "N", "N", "Y", "Y ", "NY", "y", None])))
    return rows + rows[:10] + [("001", "9/1/23", "0:0:0", "n/a", None, "Y")]


def _make_customers(rng: random.Random) -> list[tuple]:
    extract_dates = [
        date(2023, 4, 3),
        date(2023, 7, 3),
        date(2023, 10, 2),
        date(2024, 1, 2),
    ]
    random_rows = [
        (
            rng.choice([*ACCOUNTS[:-1], None, " "]),
            rng.choice(ADDRESSES),
            rng.choice(NAICS),
        )
        for _ in range(70)
    ]
    chained_rows = [
        (f"5{n // 2:02d}", f"{(n + 1) // 2} CHAIN RD", None) for n in range(40)
    ]
    edge_cases = [
        (None, None, None),
        ("account_id", "service_address", "naics"),
        ("777", None, "111"),
    ]
    feeds = ["north_res", "south [old], misc"]
    return [
        (*row, rng.choice(feeds), rng.choice(extract_dates))
        for row in random_rows * 2 + chained_rows + edge_cases
    ]


def _make_filings(rng: random.Random) -> list[tuple]:
    years = ["2022", "2023", "2023", "2024", "2024", "23", " 2023", "2", None]
    months = [
        *map(str, range(1, 13)),
        "01",
        "02",
        "03",
        "13",
        "0",
        "Q1",
        "3.0",
        "123",
        None,
    ]
    counties = ["6019", "6019", "6019", "6059", "6059", "1209", "06019", None]
    return [(None,) * 5] + [
        (*map(rng.choice, (years, months, counties, NAICS)), _random_number_text(rng))
        for _ in range(900)
    ]


def _make_audit_log(rng: random.Random) -> list[tuple]:
    run_times = [
        "03/01/2024 12:00:00 PM",
        "03/01/2024 12:00:00 AM",
        "02/29/2024 1:05:09 PM",
        "12/31/2023 11:59:59 PM",
        "03/12/2023 2:30:00 AM",
        "02/30/2024 1:00:00 PM",
        "03/05/2024 13:00:00 PM",
        "03/05/2024 0:10:00 AM",
        "03/05/2024 1:00:00 pm",
        "03/05/2024",
        None,
    ]
    log_files = ["run_1.csv", "run [2].csv", "run_3.csv", "run_4.txt"]
    source_files = [*list(FILES)[:-3], "gone.csv", " gone.csv", None]
    row_counts = ["7", "007", "12", "9" * 18, "9" * 19, "-1", " 7", None]
    column_values = (
        log_files,
        source_files,
        ['"out', None],
        ["10 bytes", "NIL", None],
        row_counts,
        run_times,
    )
    header = ("Source", "Distination", "File_Size", "Row_Count", "Time")
    edge_cases = [header, (*header[:4], None), (None,) * 5]
    rows = [tuple(map(rng.choice, column_values)) for _ in range(150)]
    return rows + rows[:5] + [(log_files[0], *row) for row in edge_cases]


def _make_holidays() -> list[tuple]:
    days = [
        "01/29/24",
        "2024-01-29",
        " 2024-02-29 ",
        "3/1/2024",
        "03/09/24",
        "2024-3-4",
        "x",
        None,
    ]
    return [
        (holiday_no, day, 'A "made up", day') for holiday_no, day in enumerate(days)
    ]
