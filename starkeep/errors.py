"""Exceptions that callers are expected to handle."""


class StarkeepError(Exception):
    """Base class for all Starkeep exceptions."""


class InvalidName(StarkeepError, ValueError):
    """A repo, branch or table name cannot be converted to a path."""


class TableNotFound(StarkeepError):
    """No data exists at the table's path."""


class SchemaMismatch(StarkeepError):
    """Columns are missing, unexpected or of the wrong type."""


class UnsupportedFormat(StarkeepError):
    """A table uses a format, such as Delta, that the library cannot write or pin to a version."""


class AmbiguousMerge(StarkeepError):
    """Multiple source rows match the same target row, making the update ambiguous."""


class ConcurrentModification(StarkeepError):
    """Another writer changed a table between this job's read and its commit."""


class RunInProgress(StarkeepError):
    """Another run holds the lock on the zone or branch."""


class RunFailed(StarkeepError):
    """A run could not complete all of its tasks."""
