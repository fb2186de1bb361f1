"""Distributed per-provider rate limiting without coordination between tasks.

A limit of r calls per second divides wall-clock time into slots of 1/r seconds. Slots are assigned round-robin
to the concurrent tasks (*lanes*), so no two calls to a provider start in the same slot. This needs no shared
state, and holds across task retries and reruns. Clock skew between machines only shifts a lane's slots;
the rate stays the same.
"""

import math
import sys
import threading
import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import AccumulatorParam, cloudpickle

from firmfold.errors import InputError

# Pickle this module by value so that the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CALLS_PER_TASK = 500
MAX_BACKOFF_SECONDS = 300


@dataclass(frozen=True)
class RateLimits:
    """Rate limit, retry and concurrency settings for provider calls.

    ``calls_per_second`` is a cluster-wide limit per provider, including retries. It is a single number or a
    mapping by provider; providers without a rate are unlimited. A call is tried up to ``attempts`` times, with
    exponential backoff starting at ``backoff_seconds``. Up to ``tasks`` tasks run concurrently, by default one
    per core, each with ``threads`` calls in flight per provider. A task commits its replies after at most
    ``calls_per_task`` calls, which bounds the number of calls repeated when a task is lost.
    """

    calls_per_second: float | Mapping[str, float] | None = None
    attempts: int = 1
    backoff_seconds: float = 1.0
    tasks: int | None = None
    threads: int = 8
    calls_per_task: int = CALLS_PER_TASK

    def rate_of(self, provider: str) -> float | None:
        """Return the provider's limit in calls per second, or None if it is unlimited."""
        rates = self.calls_per_second
        return rates.get(provider) if isinstance(rates, Mapping) else rates


def build_rate_limits(**settings) -> RateLimits:
    """Build ``RateLimits`` from the settings, raising ``InputError`` if a rate or count is not positive."""
    limits = RateLimits(**settings)
    rates = limits.calls_per_second
    values = [
        *(rates.values() if isinstance(rates, Mapping) else [rates]),
        limits.attempts,
        limits.tasks,
    ]
    if any(
        value is not None and not value > 0
        for value in [*values, limits.threads, limits.calls_per_task]
    ):
        raise InputError(
            "rates, attempts, tasks, threads and calls per task must be above zero"
        )
    return limits


class PauseAccumulatorParam(AccumulatorParam):
    """Track the latest pause deadline per provider across all lanes. Updates are idempotent."""

    def zero(self, value: dict[str, float]) -> dict[str, float]:
        return {}

    def addInPlace(
        self, acc: dict[str, float], updates: dict[str, float]
    ) -> dict[str, float]:
        return acc | {
            provider: max(deadline, acc.get(provider, 0.0))
            for provider, deadline in updates.items()
        }


class LaneRateLimiter:
    """Rate limiter for one task and provider. It uses every ``num_lanes``-th time slot, offset by ``number``."""

    def __init__(
        self, rate: float | None, number: int, num_lanes: int, paused_until: float = 0.0
    ):
        self._rate = rate
        self._number = number
        self._lanes = num_lanes
        self._queue = threading.Lock()
        self._next_slot = 0
        self.paused_until = paused_until

    def wait_for_turn(self) -> None:
        """Block until the calling thread may start a call."""
        with self._queue:
            start_time = 0.0
            while not start_time or start_time < self.paused_until:
                start_time = max(time.time(), self.paused_until)
                if self._rate:
                    slot = max(math.ceil(start_time * self._rate), self._next_slot)
                    slot += (self._number - slot) % self._lanes
                    start_time, self._next_slot = (
                        max(start_time, slot / self._rate),
                        slot + 1,
                    )
                time.sleep(max(start_time - time.time(), 0))

    def back_off(self, seconds: float) -> None:
        """Pause new calls from all of the lane's threads for ``seconds``, capped at ``MAX_BACKOFF_SECONDS``."""
        self.paused_until = max(
            self.paused_until, time.time() + min(seconds, MAX_BACKOFF_SECONDS)
        )
