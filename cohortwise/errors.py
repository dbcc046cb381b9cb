"""Exceptions that callers are expected to handle."""


class JobError(RuntimeError):
    """Base class for job failures. The message describes the cause."""


class DataQualityError(JobError):
    """Data failed a quality check that downstream steps depend on."""


class ConcurrentRunError(JobError):
    """Another run committed to the same store first. None of this run's writes are visible; retry the run."""


class ConfirmationRequiredError(JobError):
    """A destructive job was called without explicit confirmation."""


class MissingTableError(JobError):
    """A required table has not been written by an upstream job."""


class InvalidRequestError(JobError):
    """A request's filters are malformed or reference a value that is not available to the trust."""

    def __init__(self, outcome: str) -> None:
        super().__init__(f"The request was refused: {outcome}")
        self.outcome = outcome
