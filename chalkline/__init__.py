"""Spark jobs that build a warehouse and dashboard datasets from raw school listings, reviews and CSV feeds."""

from chalkline.session import build_session
from chalkline.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
