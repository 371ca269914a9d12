"""End-to-end daily pipeline: load the warehouse, then compute all dashboard metrics."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct

from epiledger.feeds import CASES, CODE
from epiledger.operators.shaping import union_labelled
from epiledger.plans import reports
from epiledger.plans.loading import load_onto_history
from epiledger.session import run_concurrently
from epiledger.storage import create_scratch_folder
from epiledger.warehouse.store import Warehouse, open_store


def load_and_serve_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    code: str | None = None,
    start: date | None = None,
    end: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the landed feeds on top of the history at ``output`` and return the dashboard metrics.

    The reports reopen the warehouse and read only from it; ``code``, ``start`` and ``end`` filter
    the drill-down. A rejected load is logged, its codes are written to ``output/refused_codes``
    and the metrics reflect the pre-load state; if ``strict``, it raises ``LoadRefusedError``.
    """
    store = output or create_scratch_folder(spark, "warehouse")
    load_onto_history(Warehouse(spark, store), data_dir, strict)
    return dashboard_cells(spark, store, code, start, end)


def dashboard_cells(
    spark: SparkSession,
    store: str,
    code: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the named reports, the KPIs and one drill-down, unpivoted to one row per cell.

    Without a ``code``, the drill-down uses the default location if it has case reports, and
    otherwise the first code that does.

    Raises:
        StoreNotFoundError: If no store exists at the given path.
    """
    if code is None:
        cases = open_store(spark, store).reported(CASES)
        sort_key = struct(col(CODE) != reports.DEFAULT_CODE, CODE)
        code = cases.select(CODE).distinct().agg(min_by(CODE, sort_key)).first()[0]
    filters = {"code": code, "start": start, "end": end}
    queries = reports.NAMED_REPORTS | {
        "kpi_totals": reports.kpi_totals,
        "state_series": partial(reports.state_series, **filters),
        "state_summary": partial(reports.state_summary, **filters),
    }
    results = run_concurrently(
        spark, {name: partial(queries[name], spark, store) for name in queries}
    )
    return union_labelled(
        "report_name", {name: reports.unpivot_report(results[name]) for name in queries}
    )
