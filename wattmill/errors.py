"""User-facing exceptions raised by the jobs."""


class WattmillError(Exception):
    """Base class for errors caused by a job's inputs or configuration."""


class InputError(WattmillError):
    """Raised when an input is missing, lacks a required column or violates a constraint."""


class NoTrainingRowsError(WattmillError):
    """Raised when too few readings remain to fit a model."""


class ModelNotFoundError(WattmillError):
    """Raised when no complete saved model exists at the given path."""
