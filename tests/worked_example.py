"""Synthetic submissions with data quality issues, and their hand-computed expected results."""

from tests.tables import day, with_arrival_metadata

LOCATIONS = [("WY", 578_759), ("GU", None), ("US", None), ("VI", 1_000)]


def iso_timestamp(day_number: int) -> str:
    return f"{day(day_number)}T00:00:00.000"


RAW_CASES = with_arrival_metadata(
    [
        (
            iso_timestamp(1),
            "WY",
            "100",
            None,
            "1",
            "1",
        ),  # No previous row to impute from.
        (
            iso_timestamp(2),
            "WY",
            "110",
            "abc",
            "1",
            "0",
        ),  # Non-numeric value is imputed.
        (
            iso_timestamp(3),
            "WY",
            "105",
            "-5",
            "1",
            "0",
        ),  # Negative value is imputed, here as 0.
        (iso_timestamp(4), "WY", "120", "15", "2", "1"),  # Superseded by the next row.
        (
            iso_timestamp(4),
            "WY",
            "125",
            None,
            "2",
            None,
        ),  # Imputed from the superseded row.
        (
            iso_timestamp(5),
            "WY",
            None,
            "2",
            "2",
            "0",
        ),  # Rolling average of 4.25 rounds to 4.2.
        (
            iso_timestamp(6),
            "WY",
            None,
            None,
            "2",
            "0",
        ),  # No imputation from forward-filled totals.
        (
            iso_timestamp(7),
            "WY",
            "-1",
            "4",
            "2",
            "0",
        ),  # Reaches the forward-fill limit of 3 rows.
        (
            iso_timestamp(8),
            "WY",
            None,
            "6",
            "2",
            "0",
        ),  # Past the limit, so the total stays null.
        (
            iso_timestamp(20),
            "WY",
            "200",
            None,
            "3",
            "1",
        ),  # Rolling windows span rows, not days.
        (iso_timestamp(21), "WY", "207", "7", "3", "0"),
        (iso_timestamp(1), "GU", "50", "50", "0", "0"),
        (iso_timestamp(1), "US", "1000", "1000", "10", "10"),
        (iso_timestamp(1), "ZZ", "1", "-1", "0", "0"),
        (iso_timestamp(1), "wy", "1", "1", "0", "0"),
        ("garbage", "WY", "1", "1", "0", "0"),
        (iso_timestamp(1), None, "1", "1", "0", "0"),
    ]
)

CLEAN_CASES = [
    ("GU", day(1), 50, 50, 0, 0, 50, 0, None, None, None),
    ("US", day(1), 1000, 1000, 10, 10, 1000, 10, None, None, None),
    ("WY", day(1), 100, None, 1, 1, None, 1, 17.28, 0.17, 578_759),
    ("WY", day(2), 110, 10, 1, 0, 10, 0.5, 19.01, 0.17, 578_759),
    ("WY", day(3), 105, 0, 1, 0, 5, 0.3, 18.14, 0.17, 578_759),
    ("WY", day(4), 125, 5, 2, 0, 5, 0.2, 21.6, 0.35, 578_759),
    ("WY", day(5), 125, 2, 2, 0, 4.2, 0.2, 21.6, 0.35, 578_759),
    ("WY", day(6), 125, None, 2, 0, 4.2, 0.2, 21.6, 0.35, 578_759),
    ("WY", day(7), 125, 4, 2, 0, 4.2, 0.1, 21.6, 0.35, 578_759),
    ("WY", day(8), None, 6, 2, 0, 4.5, 0, None, 0.35, 578_759),
    ("WY", day(20), 200, None, 3, 1, 3.4, 0.1, 34.56, 0.52, 578_759),
    ("WY", day(21), 207, 7, 3, 0, 4.8, 0.1, 35.77, 0.52, 578_759),
]

RAW_VAX_STATE = with_arrival_metadata(
    [
        (iso_timestamp(day_number), code, "0", vaccinated, "0", "0", "0", "0")
        for day_number, code, vaccinated in [
            (1, "WY", "100000"),
            (2, "WY", None),
            (3, "WY", "600000"),
            (3, "GU", "5000"),
            (2, "US", "900000"),
        ]
    ]
)

RAW_VAX_NATIONAL = with_arrival_metadata(
    [
        (iso_timestamp(day_number), doses, "40", "0")
        for day_number, doses in enumerate(
            ["100", "105", None, "103", "128", *[None] * 8, "200"], 1
        )
    ]
)

TABLES = {
    "locations": LOCATIONS,
    "raw_cases": RAW_CASES,
    "raw_vax_state": RAW_VAX_STATE,
    "raw_vax_national": RAW_VAX_NATIONAL,
}
