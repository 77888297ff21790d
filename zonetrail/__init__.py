"""Collect DNS records in bulk and analyse their history with Apache Spark."""

from zonetrail.schemas import History
from zonetrail.session import build_session
from zonetrail.sources.store import HistoryStore

__all__ = ["History", "HistoryStore", "build_session"]
