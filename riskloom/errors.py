"""Exceptions for job-level failures reported to the operator, as opposed to invalid rows, which are quarantined."""


class RiskloomError(Exception):
    """Base class for all riskloom exceptions."""


class InputError(RiskloomError):
    """An input is missing, lacks required columns, or is unsuitable for the job."""


class InvalidValueError(InputError):
    """A job in strict mode found an invalid amount or probability that would otherwise only be flagged."""


class ArtifactError(RiskloomError):
    """A saved model is incomplete, malformed or inconsistent."""


class OutputValidationError(RiskloomError):
    """A job's output violates an invariant."""
