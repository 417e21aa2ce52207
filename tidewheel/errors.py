"""Custom exceptions raised by jobs."""


class DataQualityError(ValueError):
    """The input failed a required data quality check; no output has been published."""


class ReconciliationError(RuntimeError):
    """The output row count does not reconcile with the input row count."""


class DamagedFileError(Exception):
    """A file, or a table within it, has unreadable content. Jobs quarantine it and continue."""
