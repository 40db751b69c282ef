"""Salary analytics on Spark: ingest CSV files, maintain mean salaries and forecast trends."""

from wagecurve.session import build_session
from wagecurve.sources.dataset import Dataset
from wagecurve.warehouse import Warehouse

__all__ = ["Dataset", "Warehouse", "build_session"]
