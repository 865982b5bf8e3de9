"""Library exceptions. Error messages never include secret keys or cell values."""

from collections.abc import Iterable


class VeilframeError(Exception):
    """Base class for all errors raised explicitly by the library."""


class SettingsError(VeilframeError):
    """All validation errors for a job, template or rule, detected before any data is read."""

    def __init__(self, subject: str, problems: Iterable[str]):
        self.subject = subject
        self.problems = list(problems)
        super().__init__(subject, self.problems)

    def __str__(self) -> str:
        return "\n  - ".join([f"{self.subject} is not valid:", *self.problems])


class JobError(VeilframeError):
    """A job with valid settings failed at runtime."""


class ViewExistsError(JobError):
    """The name requested for an immutable view is already in use."""


class TransformerError(VeilframeError):
    """An external transformer failed or returned a response that does not match its request."""


class StorageError(VeilframeError):
    """A stored table or directory is not in the state a job requires."""


class LeftoversError(StorageError):
    """The table is up to date, but `folders` from an earlier run still contain superseded rows."""

    def __init__(self, folders: Iterable[str]):
        self.folders = list(folders)
        super().__init__(self.folders)

    def __str__(self) -> str:
        message = "superseded rows are still on storage; delete these folders and run the job again:"
        return "\n  - ".join([message, *self.folders])


def raise_if_invalid(subject: str, problems: Iterable[str]) -> None:
    """Raise a single SettingsError listing all validation errors, if there are any."""
    if errors := list(problems):
        raise SettingsError(subject, errors)
