"""Track completed steps so that an interrupted run can resume without repeating them."""

from collections.abc import Callable
from hashlib import sha256
from typing import TypeVar

from tillhouse.filesystem import Folder

T = TypeVar("T")

_FINISHED = "finished"


class ProgressTracker:
    """Records completed steps as marker files, in one numbered folder per attempt.

    Only the latest attempt can be resumed, and only if it is unfinished and has the same
    ``job_signature``, which describes everything the results depend on. Otherwise, a new attempt
    is started.
    """

    def __init__(self, folder: Folder, job_signature: str, start_over: bool = False):
        job_marker = f"job-{sha256(job_signature.encode()).hexdigest()}"
        latest_attempt = max(
            (int(name) for name in folder.names() if name.isdecimal()), default=0
        )
        latest_folder = folder / str(latest_attempt)
        can_resume = (
            latest_folder.holds(job_marker)
            and not latest_folder.holds(_FINISHED)
            and not start_over
        )
        self._folder = latest_folder if can_resume else folder / str(latest_attempt + 1)
        self._folder.mark(job_marker)

    def step(self, name: str, action: Callable[[], T]) -> T | None:
        """Run ``action`` and return its result, unless this attempt has already completed it."""
        if self._folder.holds(name):
            return None
        result = action()
        self._folder.mark(name)
        return result

    def finish(self) -> None:
        """Mark the attempt finished so it cannot be resumed."""
        self._folder.mark(_FINISHED)
