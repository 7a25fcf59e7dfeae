"""Rate limiting and retries for calls from Spark tasks to agent endpoints and judge models."""

import heapq
import itertools
import random
import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from concurrent import futures
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions import retries

# Maximum number of requests a task buffers to find work for idle endpoints.
_LOOKAHEAD = 10_000
# Timer resolution in seconds. Shorter sleeps are unreliable, so requests due within one tick may be sent in a burst.
_TICK_S = 0.01
# Approximate overhead of submitting a call to a thread and retrieving its result.
_THREAD_OVERHEAD_S = 0.0002


class Clock:
    """Time source backed by the system's monotonic clock."""

    def now(self) -> float:
        return time.monotonic()

    def wait(
        self, in_flight: set[futures.Future], timeout_s: float | None
    ) -> set[futures.Future]:
        """Block until a future completes or the timeout expires, and return the completed futures."""
        if not in_flight:
            time.sleep(timeout_s)
            return set()
        return futures.wait(in_flight, timeout_s, futures.FIRST_COMPLETED).done


@dataclass(frozen=True)
class Limits:
    """Rate limit, concurrency and backoff settings for a service.

    Each endpoint receives at most `requests_per_second`, enforced at 10 ms resolution and shared by up to
    `tasks_per_endpoint` tasks. Each task makes up to `calls_in_flight` concurrent calls. Retries use exponential
    backoff (1, 2, 4, ... seconds), scaled by `backoff_units`.
    """

    requests_per_second: float = 2.0
    tasks_per_endpoint: int = 1
    calls_in_flight: int = 32
    backoff_units: float = 1.0

    def __post_init__(self) -> None:
        if (
            self.requests_per_second <= 0
            or min(self.tasks_per_endpoint, self.calls_in_flight) < 1
        ):
            raise ValueError(
                "The rate, the tasks and the calls in flight must be positive."
            )

    def fitted_to(self, spark: SparkSession) -> "Limits":
        """Cap `tasks_per_endpoint` at the default parallelism, unless dynamic allocation is enabled.

        The total rate is unchanged. A task waiting for a core would leave its share of that rate unused.
        """
        if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
            return self
        return replace(
            self,
            tasks_per_endpoint=min(
                self.tasks_per_endpoint, spark.sparkContext.defaultParallelism
            ),
        )

    def spread(
        self, requests: DataFrame, *key_columns: str, one_endpoint: bool = False
    ) -> DataFrame:
        """Repartition by salted `endpoint`, then sort by key hash to interleave endpoints within each partition.

        An endpoint's salts map to consecutive partitions, since two in the same task would get only one task's
        rate. Set `one_endpoint` to skip the sort when all rows have the same endpoint.
        """
        key_hash = F.xxhash64(*key_columns)
        n_tasks = max(
            int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            self.tasks_per_endpoint,
        )
        salt = F.pmod(
            key_hash,
            F.when(F.col("endpoint").isNull(), n_tasks).otherwise(
                self.tasks_per_endpoint
            ),
        )
        partitioned = requests.repartitionById(
            n_tasks, F.pmod(F.hash("endpoint") + salt, F.lit(n_tasks)).cast("int")
        )
        return (
            partitioned if one_endpoint else partitioned.sortWithinPartitions(key_hash)
        )

    def send_all(
        self,
        requests: Iterator[dict],
        send: Callable[[dict], dict],
        clock: Clock = Clock(),
    ) -> Iterator[dict]:
        """Call `send` for each request within its endpoint's rate limit, and yield the result of every attempt.

        `send` receives the request with its `attempt` number and returns it with the outcome, setting `retry` if the
        outcome is retryable. `retry` is always false in the final attempt's result. Waiting for one endpoint never
        blocks another, and requests without an endpoint are not rate limited. Calls run in a thread pool, unless the
        endpoint's recent latency is below the threading overhead.
        """
        queues, in_flight, n_pending = (
            _RateLimitedQueues(self.tasks_per_endpoint / self.requests_per_second),
            set(),
            0,
        )
        sender = _TimedSender(send, clock)

        def handle_result(result: dict, elapsed_s: float) -> dict:
            nonlocal n_pending
            sender.record(result["endpoint"], elapsed_s)
            should_retry = result["retry"] and result["attempt"] < retries.MAX_RETRIES
            if should_retry:
                backoff = (
                    min(2 ** result["attempt"], retries.MAX_BACKOFF_S) + random.random()
                )
                queues.add(
                    result | {"attempt": result["attempt"] + 1},
                    clock.now() + backoff * self.backoff_units,
                )
            else:
                n_pending -= 1
            return result | {"retry": should_retry}

        with futures.ThreadPoolExecutor(self.calls_in_flight) as pool:
            while True:
                for request in itertools.islice(requests, _LOOKAHEAD - n_pending):
                    queues.line_up(request | {"attempt": 0}, clock.now())
                    n_pending += 1
                if not n_pending:
                    return
                while len(in_flight) < self.calls_in_flight and (
                    request := queues.take(clock.now())
                ):
                    if sender.is_instant(request["endpoint"]):
                        yield handle_result(*sender(request))
                    else:
                        in_flight.add(pool.submit(sender, request))
                if n_pending:
                    timeout_s = (
                        queues.pause(clock.now())
                        if len(in_flight) < self.calls_in_flight
                        else None
                    )
                    for future in clock.wait(in_flight, timeout_s):
                        in_flight.remove(future)
                        yield handle_result(*future.result())


class _TimedSender:
    """Times calls and tracks, per endpoint, the net time saved by calling it inline instead of in a thread.

    The total starts negative, so switching to inline calls takes many fast responses. It is also capped, so a single
    slow call switches back to threads.
    """

    def __init__(self, send: Callable[[dict], dict], clock: Clock):
        self._send = send
        self._clock = clock
        self._saved = defaultdict(lambda: -_TICK_S)

    def __call__(self, request: dict) -> tuple[dict, float]:
        start_time = self._clock.now()
        return self._send(request), self._clock.now() - start_time

    def record(self, endpoint: str | None, elapsed_s: float) -> None:
        self._saved[endpoint] = min(
            self._saved[endpoint] + _THREAD_OVERHEAD_S - elapsed_s, 5 * _TICK_S
        )

    def is_instant(self, endpoint: str | None) -> bool:
        return self._saved[endpoint] > 0


class _RateLimitedQueues:
    """Per-endpoint queues that release requests `interval_s` seconds apart, or in bursts if several fit in a tick."""

    def __init__(self, interval_s: float):
        self._gap = interval_s
        self._serial = itertools.count()
        self._lead = max(_TICK_S // interval_s - 1, 0) * interval_s
        self._not_due, self._turns = [], []
        self._waiting = defaultdict(deque)
        self._free_at = {}

    def add(self, request: dict, due_at: float) -> None:
        heapq.heappush(self._not_due, (due_at, next(self._serial), request))

    def line_up(self, request: dict, now: float) -> None:
        """Enqueue a request that is already due."""
        endpoint = request["endpoint"]
        if not self._waiting[endpoint]:
            self._give_turn(endpoint, now)
        self._waiting[endpoint].append(request)

    def take(self, now: float) -> dict | None:
        """Dequeue a request that can be sent now, or return None if none is ready."""
        while self._not_due and self._not_due[0][0] <= now:
            self.line_up(heapq.heappop(self._not_due)[2], now)
        if not self._turns or self._turns[0][0] > now:
            return None
        endpoint = heapq.heappop(self._turns)[2]
        self._free_at[endpoint] = (
            now
            if endpoint is None
            else max(self._free_at.get(endpoint, now), now) + self._gap
        )
        if len(self._waiting[endpoint]) > 1:
            self._give_turn(endpoint, now)
        return self._waiting[endpoint].popleft()

    def pause(self, now: float) -> float | None:
        """Return the seconds until `take` may return a request, or None if nothing is queued."""
        return min(
            (max(heap[0][0] - now, 0) for heap in (self._not_due, self._turns) if heap),
            default=None,
        )

    def _give_turn(self, endpoint: str | None, now: float) -> None:
        heapq.heappush(
            self._turns,
            (
                self._free_at.get(endpoint, now) - self._lead,
                next(self._serial),
                endpoint,
            ),
        )
