"""Definitions of the three feeds: raw field names, stored column names and forward-fill limits."""

from collections.abc import Mapping
from dataclasses import dataclass, field

CODE = "state_code"
DATE = "report_date"
MONTH = "report_month"

# The national rollup. It is counted separately and need not equal the sum of the locations.
ROLLUP_CODE = "US"


@dataclass(frozen=True, eq=False)
class Feed:
    """A daily series of reports, either per location or for the whole country.

    Attributes:
        name: The feed name used in paths, logs and reports.
        date_field: The raw field that holds the report date.
        code_field: The raw field that holds the location code; None for a single series.
        measure_fields: Maps each raw measure field to its stored column name.
        fill_limit: The maximum number of rows to forward-fill a running total.
        daily_measures: Maps each daily measure to the running total it increments. These are
            optional in the source data; all other measures are running totals and are required.
        date_format: A Spark date pattern, for source data that does not use YYYY-MM-DD.
    """

    name: str
    date_field: str
    code_field: str | None
    measure_fields: Mapping[str, str]
    fill_limit: int
    daily_measures: Mapping[str, str] = field(default_factory=dict)
    date_format: str | None = None

    @property
    def stored_names(self) -> dict[str, str]:
        """The mapping from raw fields to stored column names, in the feed's column order."""
        code_mapping = {self.code_field: CODE} if self.code_field else {}
        return {self.date_field: DATE, **code_mapping, **self.measure_fields}

    @property
    def fields(self) -> list[str]:
        return list(self.stored_names)

    @property
    def required_fields(self) -> list[str]:
        return [
            raw
            for raw, name in self.stored_names.items()
            if name not in self.daily_measures
        ]

    @property
    def measures(self) -> list[str]:
        return list(self.measure_fields.values())

    @property
    def totals(self) -> list[str]:
        return [name for name in self.measures if name not in self.daily_measures]

    @property
    def series_keys(self) -> list[str]:
        """The key columns that identify a time series."""
        return [CODE] if self.code_field else []

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a daily report."""
        return [*self.series_keys, DATE]

    @property
    def landed_schema(self) -> str:
        """The landing schema: arrival sequence number, raw string fields and arrival timestamp."""
        fields_ddl = ", ".join(f"`{name}` string" for name in self.fields)
        return f"seq bigint, {fields_ddl}, received_at timestamp_ntz"


CASES = Feed(
    name="cases",
    date_field="submission_date",
    code_field="state",
    measure_fields={
        "tot_cases": "total_cases",
        "new_case": "new_cases",
        "tot_death": "total_deaths",
        "new_death": "new_deaths",
    },
    fill_limit=3,
    daily_measures={"new_cases": "total_cases", "new_deaths": "total_deaths"},
)

VAX_STATE = Feed(
    name="vax_state",
    date_field="date",
    code_field="location",
    measure_fields={
        "administered_cum": "doses_administered",
        "series_complete_cum": "fully_vaccinated",
        "booster_cum": "boosters",
        "administered_janssen": "doses_janssen",
        "administered_moderna": "doses_moderna",
        "administered_pfizer": "doses_pfizer",
    },
    fill_limit=7,
)

VAX_NATIONAL = Feed(
    name="vax_national",
    date_field="date",
    code_field=None,
    measure_fields={
        "administered_cum": "doses_administered",
        "series_complete_cum": "fully_vaccinated",
        "booster_cum": "boosters",
    },
    fill_limit=7,
)

FEEDS = (CASES, VAX_STATE, VAX_NATIONAL)

# Distinct raw field names across all feeds.
RAW_FIELDS = tuple(dict.fromkeys(name for feed in FEEDS for name in feed.fields))
