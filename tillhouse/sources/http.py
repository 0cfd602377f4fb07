"""Fetch a DataFrame of URLs on the executors, with retries, into a materialized attempt log."""

import math
import random
import time
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from email.utils import mktime_tz, parsedate_tz
from http.client import HTTPException
from itertools import islice
from typing import NamedTuple
from urllib.error import HTTPError

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.runtime import materialize

TOO_MANY_REQUESTS = 429
# Seconds to back off after a 429 that specifies no Retry-After delay.
DEFAULT_COOLDOWN = 10

_MAX_INT32 = 2**31 - 1
_ATTEMPTS_PER_BATCH = 64
_ATTEMPT_DDL = (
    "started_at timestamp_ntz, finished_at timestamp_ntz, http_status int, retry_after int,"
    " body string, attempt int"
)
_ATTEMPT_TYPES = [
    *[pa.timestamp("us")] * 2,
    pa.int32(),
    pa.int32(),
    pa.string(),
    pa.int32(),
]


class Response(NamedTuple):
    """An HTTP response. ``status`` is None if no response was received."""

    status: int | None
    retry_after: int | None = None
    body: str | None = None


@dataclass
class Transport:
    """The HTTP client and clock used by tasks. Subclass to override either."""

    timeout: float = 30.0

    def get(self, url: str, headers: Mapping[str, str]) -> Response:
        """Send one GET request. A malformed or non-HTTP URL returns a status of None."""
        try:
            with self._open(url, headers) as response:
                retry_after = self._seconds_to_wait(
                    response.headers.get("Retry-After", "")
                )
                return Response(response.status, retry_after, _decode(response))
        except (OSError, HTTPException, ValueError):
            return Response(None)

    def now(self) -> float:
        """Return the current Unix time in seconds."""
        return time.time()

    def sleep(self, seconds: float) -> None:
        """Sleep for the given number of seconds."""
        time.sleep(seconds)

    def _seconds_to_wait(self, retry_after: str) -> int | None:
        """Parse Retry-After (seconds or an HTTP date) as seconds, rounded up; None if invalid."""
        try:
            retry_at = parsedate_tz(retry_after)
            seconds = (
                mktime_tz(retry_at) - self.now() if retry_at else float(retry_after)
            )
            return min(max(math.ceil(seconds), 0), _MAX_INT32)
        except (ValueError, OverflowError):
            return None

    def _open(self, url: str, headers: Mapping[str, str]):
        request = urllib.request.Request(url)
        if request.type not in ("http", "https"):
            raise ValueError(f"not an HTTP address: {url}")
        # Headers may contain credentials, so don't forward them on redirects.
        for name, value in headers.items():
            request.add_unredirected_header(name, value)
        try:
            return urllib.request.urlopen(request, timeout=self.timeout)
        except HTTPError as error_response:
            return error_response


@dataclass(frozen=True)
class RetryPolicy:
    """Retry rules with exponential backoff, capped at ``longest_wait``.

    A request with no response is always retried. ``statuses=None`` retries everything but 200.
    """

    attempts: int
    first_wait: float
    longest_wait: float
    jitter: float = 0.0
    statuses: tuple[int, ...] | None = None

    def retries(self, status: int | None) -> bool:
        """Return whether ``status`` is retryable."""
        return (
            status != 200 if self.statuses is None else status in (None, *self.statuses)
        )

    def wait_after(self, attempt: int) -> float:
        """Return the backoff in seconds after a failed ``attempt`` (1-based)."""
        delay = self.first_wait * 2 ** (attempt - 1) + random.uniform(0, self.jitter)
        return min(delay, self.longest_wait)


class _SharedMarkers:
    """Cross-task state stored in the names of empty files, so writes are atomic and lock-free."""

    def __init__(self, folder: str):
        self._folder = folder.replace("s3a://", "s3://", 1)
        self._opened = None

    def _notes(self, key: int) -> list[str]:
        filesystem, root = self._open()
        selector = fs.FileSelector(f"{root}/{key}", allow_not_found=True)
        return [file_info.base_name for file_info in filesystem.get_file_info(selector)]

    def _leave(self, key: int, marker: str) -> None:
        filesystem, root = self._open()
        filesystem.create_dir(f"{root}/{key}")
        filesystem.open_output_stream(f"{root}/{key}/{marker}").close()

    def _open(self) -> tuple[fs.FileSystem, str]:
        self._opened = self._opened or fs.FileSystem.from_uri(self._folder)
        return self._opened


class SharedCooldown(_SharedMarkers):
    """A per-server rate-limit cooldown, shared across executors.

    A rate limit applies to the client as a whole, so one task's 429 must pause the other tasks.
    """

    def deadline(self, server_id: int) -> float:
        """Return the latest cooldown deadline recorded by any task, or 0 if there is none."""
        return max(map(float, self._notes(server_id)), default=0)

    def extend(self, server_id: int, deadline: float) -> None:
        """Record a cooldown deadline for the server."""
        self._leave(server_id, str(deadline))


class SharedCircuitBreaker(_SharedMarkers):
    """Trips a circuit on all executors after ``failures`` consecutive URLs fail permanently.

    Only failures and the successes that end a streak are recorded, so a healthy run writes nothing.
    """

    def __init__(
        self, folder: str, failures: int, is_success: Callable[[Response], bool]
    ):
        super().__init__(folder)
        self._failures = failures
        self._is_good = is_success

    def has_tripped(self, circuit_id: int) -> bool:
        """Return whether the circuit is open, meaning its remaining URLs should be skipped."""
        return "F" * self._failures in self._history(circuit_id)

    def record(self, circuit_id: int, last_response: Response) -> None:
        """Record the final outcome of a URL."""
        history = self._history(circuit_id)
        outcome = "S" if self._is_good(last_response) else "F"
        if "F" in (outcome, history[-1:]):
            self._leave(circuit_id, f"{len(history):012}-{uuid.uuid4().hex}-{outcome}")

    def _history(self, circuit_id: int) -> str:
        return "".join(marker[-1] for marker in sorted(self._notes(circuit_id)))


def fetch(
    requests: DataFrame,
    policy: RetryPolicy,
    transport: Transport,
    headers: Mapping[str, str] | None = None,
    cooldown_folder: str | None = None,
    breaker: SharedCircuitBreaker | None = None,
) -> DataFrame:
    """GET each row's ``url`` and return the row once per attempt, with a unique ``log_id``.

    Each partition makes one request at a time. With a ``cooldown_folder``, a 429 pauses all rows
    with the same ``server`` ID. With a ``breaker``, a row is skipped once its ``circuit`` has
    tripped. The log is materialized before it is returned, so that re-evaluating the plan does not
    repeat the requests.
    """
    cooldown = cooldown_folder and SharedCooldown(cooldown_folder)

    def fetch_with_retries(row: dict) -> Iterator[tuple]:
        if breaker and breaker.has_tripped(row["circuit"]):
            return
        for attempt in range(1, policy.attempts + 1):
            while (
                cooldown
                and (delay := cooldown.deadline(row["server"]) - transport.now()) > 0
            ):
                transport.sleep(delay)
            started_at = transport.now()
            response = transport.get(row["url"], headers or {})
            finished_at = transport.now()
            throttled = cooldown and response.status == TOO_MANY_REQUESTS
            if throttled:
                cooldown.extend(
                    row["server"],
                    finished_at + (response.retry_after or DEFAULT_COOLDOWN),
                )
            yield int(started_at * 1e6), int(finished_at * 1e6), *response, attempt
            if not policy.retries(response.status) or attempt == policy.attempts:
                break
            if not throttled:
                transport.sleep(policy.wait_after(attempt))
        if breaker:
            breaker.record(row["circuit"], response)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            attempts = (
                (row_index, *attempt)
                for row_index, row in enumerate(batch.to_pylist())
                for attempt in fetch_with_retries(row)
            )
            while entries := list(islice(attempts, _ATTEMPTS_PER_BATCH)):
                row_indices, *columns = zip(*entries)
                arrays = [
                    pa.array(column, dtype)
                    for column, dtype in zip(columns, _ATTEMPT_TYPES)
                ]
                yield pa.record_batch(
                    batch.take(list(row_indices)).columns + arrays, names=schema.names
                )

    schema = StructType([*requests.schema, *StructType.fromDDL(_ATTEMPT_DDL)])
    log = requests.mapInArrow(fetch_partition, schema)
    return materialize(log.withColumn("log_id", F.monotonically_increasing_id()))


def _decode(response) -> str:
    content = response.read()
    try:
        return content.decode(
            response.headers.get_content_charset("utf-8"), errors="replace"
        )
    except LookupError:
        return content.decode("utf-8", errors="replace")
