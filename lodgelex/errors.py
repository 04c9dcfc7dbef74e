"""Exceptions raised by lodgelex."""


class LodgelexError(Exception):
    """Base class for user-actionable errors. The failed operation has not corrupted stored data."""


class InvalidSettingError(LodgelexError, ValueError):
    """A setting, name or column contract is invalid."""


class TooLargeError(LodgelexError, ValueError):
    """Data that must fit on a single machine is too large."""


class TooLittleDataError(LodgelexError, ValueError):
    """There is not enough data for the requested operation."""


class ImpossibleSplitError(TooLittleDataError):
    """Rows have no class label, or the classes are too small to appear in both splits."""


class EmptyVocabularyError(TooLittleDataError):
    """No term meets the minimum document frequency."""


class ValidationError(LodgelexError):
    """Data failed an error-level validation check."""


class MissingTableError(LodgelexError):
    """No committed table exists with the given name."""


class TableExistsError(LodgelexError):
    """The table or version being created already exists."""


class ColumnMismatchError(LodgelexError):
    """The columns of the incoming rows do not match the table schema."""


class KeyMismatchError(LodgelexError):
    """The incoming rows do not use the same key as the table."""


class NotConvergedError(LodgelexError):
    """An iterative fit reached its iteration limit before converging."""


class DamagedTableError(LodgelexError):
    """A table's files no longer match the committed data."""


class VersionMismatchError(LodgelexError):
    """Two stored artifacts come from incompatible versions."""
