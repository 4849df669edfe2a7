"""Errors caused by the data. They are not transient, so runs do not retry them."""


class DataError(Exception):
    """Base class for errors caused by invalid or missing input data."""


class NoInputFiles(DataError, FileNotFoundError):
    """The input folder contains no daily files."""


class TableNotFound(DataError, FileNotFoundError):
    """The table has no committed writes yet."""


class InvalidHeader(DataError):
    """A file does not start with the expected header."""


class MalformedInput(DataError):
    """A line could not be parsed during a strict load."""


class QualityFailure(DataError):
    """Data tests failed and the caller chose to treat failures as fatal."""


class AmountOutOfRange(DataError):
    """A well-formed line has an amount that would overflow the fact table's amount column."""
