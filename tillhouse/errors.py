"""Non-retryable data errors. Rerunning the job on the same input would fail again."""


class DataError(Exception):
    """The data is invalid for the requested step."""


class IngestError(DataError):
    """A source is missing or cannot be read."""


class QualityGateError(DataError):
    """A blocking data quality check failed."""


class BuildError(DataError):
    """The marts cannot be built from the staging tables."""
