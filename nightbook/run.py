"""Job run context: the timestamp and user of an execution."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightbook.functions.times import timestamp_ntz_literal


@dataclass(frozen=True)
class Run:
    """One execution of a job.

    Jobs never read the system clock: ``now`` is a timezone-naive timestamp fixed by the caller, so
    that retried tasks and restarted jobs write the same rows.
    """

    now: datetime
    user: str

    @property
    def today(self) -> date:
        return self.now.date()

    def modified(self) -> dict[str, Column]:
        """Return the audit column values for a row that this run updates."""
        return {
            "modified_at": timestamp_ntz_literal(self.now),
            "modified_by": F.lit(self.user),
        }

    def created(self) -> dict[str, Column]:
        """Return the audit column values for a row that this run inserts."""
        return {
            "created_at": timestamp_ntz_literal(self.now),
            "created_by": F.lit(self.user),
            **self.modified(),
            "active": F.lit(True),
        }
