"""Synthetic edge-case inputs: nulls, ties, extreme values, boundary timestamps and malformed strings."""

import json
import random

TENANTS = ["tarnwick"] * 4 + ["tarnwick2", "Ünï tenant"]
SKUS = ["A", "A", "A", "B", "C", "a", "A ", "", "ｚ", "𝒜"]
WAREHOUSES = ["W1", "W1", "W2", "W3", "W4", "w1", ""]
REGIONS = ["westreach"] * 6 + ["Westreach", ""]
COUNTRIES = ["velmark"] * 6 + ["VELMARK", "a/b=c", ""]
QUANTITIES = [None, 0, 0, -3, 1, 5, 5, 6, 7, 7, 8, 40, 900, 2**31 - 1, -(2**31)]
BOUNDARIES = [
    "2026-02-01",
    "2026-03-01",
    "2026-05-01",
    "2026-05-02",
    "2026-05-25",
    "2026-06-01",
    "2026-07-01",
]
TIMES = [
    *BOUNDARIES,
    *(f"{day}T01:00:00+02:00" for day in BOUNDARIES),
    *(
        f" 2026-{month:02}-{day:02} 06:00:00.5 "
        for month in range(1, 7)
        for day in (3, 11, 20)
    ),
    "2026-05-31T23:59:59.999999Z",
    "2026-05-01T00:00:00",
    "1969-12-31T23:00:00",
    "2026-02-30",
    "",
    None,
]
STATUSES = [
    "planned",
    " IN_TRANSIT ",
    "open",
    "Confirmed",
    "received",
    " Received",
    "CANCELLED",
    "lost",
    None,
]
