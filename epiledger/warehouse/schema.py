"""Star schema definition: one location dimension and three daily fact tables."""

from epiledger.feeds import CASES, CODE, DATE, VAX_NATIONAL, VAX_STATE, Feed
from epiledger.warehouse.table import TableSpec

_KEY_TYPES = {CODE: "string", DATE: "date"}


def build_fact_spec(feed: Feed) -> TableSpec:
    """Build a feed's fact table spec from its keys and reported measures only."""
    columns = {key: _KEY_TYPES[key] for key in feed.keys} | dict.fromkeys(
        feed.measures, "double"
    )
    return TableSpec(
        f"fact_{feed.name}", columns, feed.keys, monthly=bool(feed.code_field)
    )


DIM_STATE = TableSpec("dim_state", {CODE: "string", "population": "bigint"}, [CODE])

FACT_CASES = build_fact_spec(CASES).with_columns(
    new_cases_7d_avg="double",
    new_deaths_7d_avg="double",
    total_cases_per_100k="double",
    total_deaths_per_100k="double",
)
FACT_VAX_STATE = build_fact_spec(VAX_STATE).with_columns(pct_fully_vaccinated="double")
FACT_VAX_NATIONAL = build_fact_spec(VAX_NATIONAL).with_columns(
    daily_doses="double", daily_doses_7d_avg="double"
)

FACTS = {CASES: FACT_CASES, VAX_STATE: FACT_VAX_STATE, VAX_NATIONAL: FACT_VAX_NATIONAL}
