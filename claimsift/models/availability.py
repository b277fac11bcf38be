"""Endpoint availability: readiness polling and a circuit breaker to avoid wasting calls during an outage.

A client may provide an ``is_ready()`` check that does not call the model. A check that raises counts as failed.
"""

from __future__ import annotations

import logging
import math
import threading
import time
from dataclasses import dataclass

from claimsift.models.clients import JudgeClient, PerRowClient, is_transient_error

log = logging.getLogger(__name__)


def is_ready(client: JudgeClient | PerRowClient) -> bool:
    """Run the client's readiness check once. A client without one is assumed to be ready."""
    try:
        return not _has_readiness_check(client) or bool(client.is_ready())
    except Exception as error:
        log.info("The readiness check failed: %r", error)
        return False


@dataclass(frozen=True)
class Waiting:
    """Polls endpoint readiness every ``pause`` seconds for up to ``limit`` seconds, or indefinitely if unset."""

    pause: float = 10.0
    limit: float | None = None

    def __post_init__(self) -> None:
        if self.pause < 0 or (self.limit or 0) < 0:
            raise ValueError(
                "the pause between checks and the waiting limit cannot be negative"
            )

    def until_ready(self, client: JudgeClient | PerRowClient) -> bool:
        """Block until the client is ready and return True, or return False on timeout."""
        deadline = math.inf if self.limit is None else time.monotonic() + self.limit
        while not is_ready(client):
            if (remaining := deadline - time.monotonic()) <= 0:
                return False
            log.info("Waiting for the judge's endpoint")
            time.sleep(min(self.pause, remaining))
        return True


@dataclass(frozen=True)
class CircuitBreaker:
    """Stops a task from making further calls once the endpoint is down.

    After a transient error (timeout, connection failure, HTTP 429 or 5xx), the circuit opens if the client's readiness
    check fails. A flaky but available endpoint therefore never trips the breaker, and an outage only costs the calls
    in flight. Without a check, the circuit opens after ``failures_in_a_row`` consecutive transient errors in one task.
    """

    failures_in_a_row: int = 10

    def __post_init__(self) -> None:
        if self.failures_in_a_row < 1:
            raise ValueError(
                f"a breaker cannot open after {self.failures_in_a_row} failures"
            )


class CircuitState:
    """Circuit breaker state shared by the threads of one task. The circuit never opens if ``breaker`` is None."""

    def __init__(
        self, client: JudgeClient | PerRowClient, breaker: CircuitBreaker | None
    ) -> None:
        self._client, self._breaker = client, breaker
        self._lock = threading.Lock()
        self._n_failures = 0
        self.is_open = False

    def shows_outage(self, outcome: object) -> bool:
        """Record a call's reply or error, and return whether the call failed because the endpoint is down."""
        if self._breaker is None or not is_transient_error(outcome):
            self._n_failures = 0
            return False
        with self._lock:
            self._n_failures += 1
            self.is_open = self.is_open or self._is_down()
        return self.is_open

    def _is_down(self) -> bool:
        if _has_readiness_check(self._client):
            return not is_ready(self._client)
        return self._n_failures >= self._breaker.failures_in_a_row


def _has_readiness_check(client: JudgeClient | PerRowClient) -> bool:
    return callable(getattr(client, "is_ready", None))
