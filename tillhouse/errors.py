"""Validation errors. Jobs raise these before modifying any table."""


class Refused(Exception):
    """The input failed validation. The message gives the reason."""


class LoadRejectedError(Refused):
    """A delivery or batch failed validation. ``status`` is the reason code shown in load reports."""

    def __init__(self, status: str, message: str) -> None:
        super().__init__(message)
        self.status = status


class InvalidQuestionError(Refused):
    """A question requests data that the target mart does not provide."""


class CorruptTableError(Refused):
    """A table's files do not match its last committed write."""
