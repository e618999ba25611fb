"""Fuzz data for tables that satisfy only the source contract: IDs are unique and repeated arrivals are exact duplicates.

All text is synthetic, and much of it is deliberately malformed.
"""

from datetime import date, datetime, timedelta
from random import Random

MAX_INT = 2**31 - 1
COUNT_COLUMNS = [
    "unique_reach",
    "clicks",
    "likes",
    "shares",
    "comments",
    "leads",
    "conversions",
]

NAMES = [
    "Ash",
    "Ash",
    "ash",
    " Ash ",
    "Bo, Jr.",
    'The "Cy"',
    "a\\b\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
]
NAMES += ["#1", "Zoë", "Zoë", "😀" * 100, "😀" * 101, "ﬁ", "x" * 3000, "", None]
EDGE_CASE_LABELS = [
    "",
    " ",
    "3D art",
    "éco (home_office)",
    "игры/ИГРЫ",
    "a😀b",
    "k=v/%20",
    "Long / " * 60,
    None,
]
COUNTS = [0, 1, 2, 3, 7, 23, 160, -5, None]
MONEY_AMOUNTS = [
    "0.00",
    "0.01",
    "-250.00",
    "333.33",
    "4100.00",
    "9999.99",
    "10000.00",
    "50000.00",
    "50000.01",
    None,
]
DATES = [date(2021, 12, 31), date(2024, 2, 29), date(2025, 6, 30), date(2025, 12, 31)]
TIMESTAMPS = [
    datetime(2025, 7, 1) + timedelta(microseconds=offset)
    for offset in (-(10**14), -1, 0, 10**12)
]
PLATFORM_INPUTS = [
    None,
    [],
    [None],
    ["CLIPPER", "clipper", "ÜNÏ (X-Y)"],
    [" clipper"],
    ["P" * 51],
]
CSV_VALUES_BY_TYPE = {
    "string": [
        "Ash",
        " Ash ",
        '"Bo, Jr."',
        '"a ""b"""',
        '"two\r\nlines"',
        '""',
        "",
        "y" * 90,
        "y" * 101,
    ],
    "int": ["7", "7", "7", "007", '"7"', "-0", "", ""],
    "bigint": ["1", "2", "3", "4", "5", "6", "7", ""],
    "date": ["2024-02-29", "2024-02-29", "2024-03-01", "1500-03-01", "1582-10-10", ""],
    "decimal": ["1", "-1.5", "9999999999.99", ""],
    "boolean": ["true", "FALSE", "tRuE", ""],
}
MALFORMED_NUMBERS = [
    "1e4",
    "+7",
    " 7",
    "7\n",
    "٧",
    "7.",
    "1.234",
    "2147483648",
    "10000000000",
]
MALFORMED_NUMBERS += [
    "2023-02-29",
    "2024-1-5",
    "0000-01-01",
    "yes",
    "101",
    'a"b',
    '"a"b',
    '"open',
    "a,b",
]
