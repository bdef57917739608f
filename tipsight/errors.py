"""Exceptions raised when a job cannot proceed."""


class InputError(ValueError):
    """An input is missing, empty, lacks a required column or contains an invalid value."""


class CheckFailed(ValueError):
    """A strict data-quality check failed."""


class NotEnoughData(ValueError):
    """The data is valid but insufficient for the requested model or series."""
