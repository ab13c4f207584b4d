"""Exceptions that callers are expected to handle."""


class JobError(RuntimeError):
    """Raised when a job fails. Previously committed data remains intact."""


class ConcurrentCommitError(JobError):
    """Raised when another writer commits to the table first. Retrying the job starts from that commit."""
