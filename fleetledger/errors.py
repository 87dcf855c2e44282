"""Exceptions that jobs raise for callers to handle."""

from pyspark.sql import DataFrame


class FleetLedgerError(Exception):
    """Base class for input and configuration errors.

    ``findings`` holds the rows the job would have returned, if they were computed before the failure.
    """

    def __init__(self, message: str, findings: DataFrame | None = None):
        super().__init__(message)
        self.findings = findings


class MissingTableError(FleetLedgerError):
    """A required table is missing from the given directory."""


class AssumptionError(FleetLedgerError):
    """A cost assumption is missing, or lacks a source or confidence level."""


class DeliveryError(FleetLedgerError):
    """Input files are missing, corrupt or malformed."""


class QualityGateError(FleetLedgerError):
    """A blocking data-quality check failed, so nothing may be published."""


class ConcurrentWriteError(FleetLedgerError):
    """Another writer published to the same table first."""


class StreamSourceError(FleetLedgerError):
    """A stream's source table was replaced in a way that prevents the stream from continuing."""
