"""User-correctable errors, which the CLI reports without a traceback."""


class EmptyTrainingSetError(ValueError):
    """Raised when there are no rows to train a model on."""


class ModelNotFoundError(FileNotFoundError):
    """Raised when the requested model has not been trained."""
