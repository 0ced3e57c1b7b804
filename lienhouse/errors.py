"""Exceptions raised to abort a job. All of them leave published tables intact."""


class LienhouseError(Exception):
    """Base class for errors raised by this library."""


class InvalidInputError(LienhouseError):
    """The input or an argument is invalid for the job."""


class EmptyInputError(InvalidInputError):
    """The input contains no loadable records."""


class DataQualityError(LienhouseError):
    """A result failed the data quality checks required for publishing."""
