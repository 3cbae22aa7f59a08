"""User-facing errors, which the CLI reports without a traceback."""


class HourcastError(Exception):
    """Base class for all errors raised explicitly by hourcast."""


class SettingsError(HourcastError, ValueError):
    """A setting or argument has an invalid value."""


class SchemaError(HourcastError, ValueError):
    """An input is missing required columns."""


class MissingInputError(HourcastError, LookupError):
    """A required table, directory, model or experiment does not exist."""


class EmptySplitError(HourcastError):
    """The panel is too short to produce any windows for a split."""


class TrainingError(HourcastError):
    """Model training failed."""


class ConflictError(HourcastError):
    """Another job wrote to a stored table concurrently."""
