"""Exceptions that callers can handle."""


class GradewoodError(Exception):
    """Base class for errors that the CLI prints without a stack trace."""


class InputNotFoundError(GradewoodError):
    """An input path or a stored table does not exist."""


class RejectedDataError(GradewoodError):
    """A job in strict mode encountered an invalid line or row."""


class NoTrainingDataError(GradewoodError):
    """The training data contains no usable rows."""


class ModelError(GradewoodError):
    """A model is missing, incomplete or too large to send to the executors."""


class MissingTreesError(ModelError):
    """A model has metadata but no tree data."""


class CommitConflictError(GradewoodError):
    """A table has newer commits than expected, due to another writer or a lost stream checkpoint."""
