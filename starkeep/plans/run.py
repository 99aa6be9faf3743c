"""Run identity and progress reporting."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

_LOG = logging.getLogger("starkeep")

# The steps that a table goes through in a run.
WRITTEN = "written"
COMMITTED = "committed"
LOGGED = "logged"
PUBLISHED = "published"

# Called with the step and table name after each step completes. An exception aborts the run.
ProgressCallback = Callable[[str, str], None]


def log_progress(step: str, table_name: str) -> None:
    """Log a completed step to the Python logger. This is the default `ProgressCallback`."""
    _LOG.info("%s %s", table_name, step)


@dataclass(frozen=True)
class Run:
    """One execution of a job. Scheduled runs share a job ID but have different start times."""

    job_id: str
    started_at: datetime

    @classmethod
    def start(cls, job_id: str = "", started_at: datetime | None = None) -> Run:
        """Create a run. The start time defaults to now, and an empty job ID to that timestamp."""
        started_at = started_at or datetime.now()
        return cls(job_id or f"{started_at:%Y%m%d%H%M%S%f}", started_at)

    @property
    def checked_at(self) -> datetime:
        """The start time truncated to seconds, as recorded in the check log."""
        return self.started_at.replace(microsecond=0)
