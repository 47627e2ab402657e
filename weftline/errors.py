"""Exceptions that callers can catch and handle."""


class WeftlineError(Exception):
    """Base class for errors raised by this library."""


class OutputExistsError(WeftlineError):
    """Raised when a job's output path already exists."""


class MalformedInputError(WeftlineError):
    """Raised when a load in strict mode encounters lines it cannot parse."""


class NegativeCycleError(WeftlineError):
    """Raised when a search reaches a negative-weight cycle, so shortest paths are undefined."""


class NotConvergedError(WeftlineError):
    """Raised when an iterative algorithm stops making progress before it converges."""


class ConcurrentWriteError(WeftlineError):
    """Raised when another writer commits to a table first."""
