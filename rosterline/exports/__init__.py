"""Export published snapshots as files and validate them against control totals."""


class ControlTotalError(RuntimeError):
    """Raised when data read back from an export does not match its control totals."""
