"""Job exceptions with user-facing messages."""


class BuildError(RuntimeError):
    """Raised when a job cannot start or its output cannot be published."""


class PublishConflict(BuildError):
    """Raised when a concurrent writer has modified a table that this job read or wrote."""
