"""Exceptions that callers can handle."""


class TallycastError(Exception):
    """Base class for all errors the library raises intentionally."""


class SourceError(TallycastError, OSError):
    """An input file cannot be read."""


class SchemaError(TallycastError, ValueError):
    """Columns are missing, unexpected, ambiguous or of an incompatible type."""


class DataQualityError(TallycastError, ValueError):
    """A job in strict mode found invalid input that would otherwise be quarantined."""


class NotFoundError(TallycastError, LookupError):
    """A table, cache or model is not in the store."""
