"""Errors that callers are expected to handle."""


class NotEnoughData(ValueError):
    """The input has too few valid rows to fit the model."""


class LostProgress(RuntimeError):
    """A stream's output is ahead of its checkpoint, so resuming would lose or duplicate rows."""
