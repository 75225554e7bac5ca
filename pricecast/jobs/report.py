"""Status reports returned by jobs."""

import logging
from dataclasses import dataclass

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobReport:
    """The result of a completed or skipped job.

    Attributes:
        job: the job name.
        status: ``done``, or ``skipped`` if there was nothing to write.
        rows: the number of rows loaded.
        table_rows: the target table's row count after the job, if the job computes it.
        note: why the job was skipped, or what it excluded.
    """

    job: str
    status: str
    rows: int
    table_rows: int | None
    note: str

    @classmethod
    def done(
        cls, job: str, rows: int, table_rows: int | None = None, note: str = ""
    ) -> "JobReport":
        """Log and return the report of a job that wrote to its table."""
        return cls(job, "done", rows, table_rows, note)._logged()

    @classmethod
    def skipped(
        cls, job: str, reason: str, table_rows: int | None = None
    ) -> "JobReport":
        """Log and return the report of a job that left its table unchanged."""
        return cls(job, "skipped", 0, table_rows, reason)._logged()

    @property
    def was_skipped(self) -> bool:
        """Whether the job had nothing to write."""
        return self.status == "skipped"

    def _logged(self) -> "JobReport":
        logger.info("%s", self)
        return self
