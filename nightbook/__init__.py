"""Trading calendars, trade-date arithmetic and nightly portfolio loads on Apache Spark."""

from nightbook.run import Run
from nightbook.session import build_session
from nightbook.sources.warehouse import Warehouse

__all__ = ["Run", "Warehouse", "build_session"]
