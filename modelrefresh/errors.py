"""Errors the jobs raise, with the messages operators look for in job logs."""


class RetrainError(Exception):
    """Base of the errors a retraining or registration job ends with."""


class NoJobsInScope(RetrainError):
    def __init__(self) -> None:
        super().__init__("No jobs in scope to retrain.")


class SomeJobsFailed(RetrainError):
    def __init__(self) -> None:
        super().__init__("Some jobs failed.")


class TimeoutReached(RetrainError):
    def __init__(self) -> None:
        super().__init__("Timeout reached")


class NoCommonVersion(RetrainError):
    def __init__(self, names) -> None:
        super().__init__(f"no common version of {', '.join(names)}")


class MissingVersion(RetrainError):
    def __init__(self, version: str, slots) -> None:
        super().__init__(f"version {version} is missing for slots {', '.join(slots)}")


class UnknownAsset(RetrainError):
    def __init__(self, reference: str, kind: str) -> None:
        super().__init__(f"no {kind} asset in the catalog for reference {reference!r}")


class RejectedSource(RetrainError):
    def __init__(self, what: str) -> None:
        super().__init__(f"registration rejected {what}")
