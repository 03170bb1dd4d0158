"""Exceptions for expected job failures, with messages intended for operators."""


class JobError(RuntimeError):
    """Base class for expected job failures."""


class SetupError(JobError):
    """A required setting or JAR is missing from the session or environment."""


class IngestError(JobError):
    """One or more requested months were not ingested into bronze."""


class KeyViolationError(JobError):
    """A key column contains null or duplicate values."""


class LoadError(JobError):
    """The warehouse does not contain the expected rows after a load."""
