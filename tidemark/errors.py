"""Error codes for the error table, and the exceptions raised by jobs."""

from enum import Enum


class Problem(Enum):
    """An error type, with its numeric code and description."""

    INVALID_LOCATION = (
        51000,
        "The request lacks a name, or its database does not exist.",
    )
    UNKNOWN_SERVER = 51001, "The server is not known."
    LOCATION_TAKEN = 51003, "The database is registered under another name."

    MISSING_KEY = 53101, "The journal row has no key."
    INVALID_VERSION = 53102, "The journal row has no positive version."
    INVALID_OPERATION = 53103, "The operation is not I, U or D."
    UNKNOWN_ENTITY = 53104, "The entity is not registered."
    MALFORMED_KEY = 53105, "The row key is not a JSON object."
    LATE_CHANGE = 53106, "The change arrived at or below its entity's mark."

    NO_AUTHORITY = 53201, "The entity's authority is not registered."
    INACTIVE = 53202, "The entity is not active."
    NO_KEY = 53203, "No primary key is recorded for the entity."
    UNTRACKED = 53204, "The source does not track the table."
    STALE = 53205, "Changes above the entity's mark have expired; it needs a reseed."
    NO_USABLE_EXPORT = (
        53206,
        "The entity is stale, and no export is recent enough to reseed it.",
    )

    DATABASE_NOT_FOUND = 53301, "The authority's database is not in the catalog."
    TABLE_NOT_FOUND = 53302, "The entity's table is not in the catalog."
    CYCLIC_REFERENCES = (
        53303,
        "The table's foreign keys lead to a cycle; its changes get no batch.",
    )

    UNREADABLE_LINE = 53401, "The line is not a journal row."
    UNREADABLE_ENVELOPE = 53402, "The body is not a change envelope."
    MALFORMED_MANIFEST = 53403, "The key manifest is not well-formed."
    DURATION_OUT_OF_RANGE = (
        53404,
        "The reply's duration exceeds 32 bits; its run holds the limit.",
    )

    JOB_FAILED = 53900, "The job failed and published nothing."

    def __init__(self, code: int, description: str):
        self.number = code
        self.description = description

    @classmethod
    def numbered(cls, code: int) -> "Problem":
        """Look up a problem by its error code."""
        return next(problem for problem in cls if problem.number == code)


class TidemarkError(Exception):
    """Base class for Tidemark's own exceptions."""


class RefusedError(TidemarkError):
    """Raised when a job rejects a request. ``problem`` identifies the reason."""

    def __init__(self, problem: Problem, subject: str):
        super().__init__(f"{subject} was refused. {problem.description}")
        self.problem = problem


class DuplicateKeyError(TidemarkError):
    """Raised when distinct rows share a key that must be unique."""


class ConcurrentWriteError(TidemarkError):
    """Raised when another writer modified the store while a transaction was open."""


class OutdatedSnapshotError(TidemarkError):
    """Raised when a table snapshot is too old to be updated from the journal."""
