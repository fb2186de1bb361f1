"""Exceptions that callers can handle."""


class InputError(ValueError):
    """An input or setting is invalid; the job stopped without publishing anything."""


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the same output folder first; nothing was published."""


class CallsAbortedError(RuntimeError):
    """A client aborted the run. All responses received so far are in the journal, and a rerun resumes from there."""
