"""Exceptions raised when a job aborts."""


class JobError(RuntimeError):
    """Base class for deliberate job failures. The message explains how to fix the problem."""


class BadLinesError(JobError):
    """An export contains invalid lines and skipping them is not allowed."""


class LayoutError(JobError):
    """File names or layout prevent the job from reading or appending data."""


class ReconciliationError(JobError):
    """A job's output does not reconcile with its input."""


class ConvergenceError(JobError):
    """A model did not converge within the iteration limit."""
