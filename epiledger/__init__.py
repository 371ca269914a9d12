"""Clean, store and analyse daily case and vaccination reports with Spark."""

from epiledger.feeds import CASES, FEEDS, VAX_NATIONAL, VAX_STATE, Feed
from epiledger.operators.cleaning import clean_feed
from epiledger.sources.landing import Landing
from epiledger.warehouse.store import Snapshot, Warehouse, open_store

__all__ = [
    "CASES",
    "FEEDS",
    "VAX_NATIONAL",
    "VAX_STATE",
    "Feed",
    "Landing",
    "Snapshot",
    "Warehouse",
    "clean_feed",
    "open_store",
]
