"""Errors raised when a job fails its precondition checks."""

from enum import Enum


class RejectionReason(Enum):
    """A reason for rejecting a job, with the error code used by schedulers and runbooks."""

    UNKNOWN_FEED = 50001, "The settings table has no feed with this code."
    DATE_OUT_OF_RANGE = 50002, "The reference date lies outside the publication window."
    NO_MEMBERS_STAGED = 50003, "The extract has no member in force on the as-of day."
    ANOTHER_JOB_RUNNING = 50005, "The run log shows a job that is still at work."
    NO_MEMBERS_LOADED = (
        50010,
        "The member table is empty; the core load has to come first.",
    )
    INACTIVE_FEED = (
        50020,
        "The feed is missing from the settings table or is not active.",
    )
    NO_SPANS_LOADED = 50021, "The span table is empty; the core load has to come first."
    NO_PROVIDERS_LOADED = (
        50022,
        "The provider table is empty; load the satellites first.",
    )

    def __init__(self, code: int, message: str):
        self.code = code
        self.message = message


class JobRefused(RuntimeError):
    """Raised when a job fails a precondition check, before it modifies any table."""

    def __init__(self, reason: RejectionReason):
        super().__init__(f"{reason.code}: {reason.message}")
        self.refusal = reason
