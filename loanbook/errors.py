"""Exceptions that abort a job. Each error message explains what to fix."""


class LoanbookError(Exception):
    """Base class for all loanbook errors, which the CLI reports as one-line messages."""


class MissingColumnsError(LoanbookError, ValueError):
    """An input is missing columns required by its schema."""


class UnclosedQuoteError(LoanbookError, ValueError):
    """A quoted CSV field has no closing quote."""


class EmptyScriptError(LoanbookError, ValueError):
    """A SQL script contains no statements."""


class DateParseError(LoanbookError, ValueError):
    """A table contains date strings that fail strict parsing."""


class UnexpectedFilesError(LoanbookError, FileExistsError):
    """A folder to be overwritten contains files that are not the output of a previous run."""


class StageNotReadyError(LoanbookError, RuntimeError):
    """A stage was requested before its input was produced."""


class ConcurrentWriteError(LoanbookError, RuntimeError):
    """Another job modified the stored state after this job read it."""


class MissingSharedStorageError(LoanbookError, RuntimeError):
    """The cluster has no configured storage location that all executors can access."""
