"""LLM judge clients.

A client is any picklable, thread-safe callable that takes a ``JudgeRequest`` and returns the reply text. It raises
on failure; the job records the error message and continues with the remaining claims. A client may also declare an
``identity``, used as the cache key for its replies, and provide an ``is_ready()`` readiness check.
"""

from __future__ import annotations

import http.client
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

# Error message prefixes that mark a failure as transient and therefore retryable.
TRANSIENT_ERROR_PREFIXES = ("timeout", "connection", "status 429", "status 5")


@dataclass(frozen=True)
class JudgeRequest:
    """A chat request. ``messages`` are dicts of ``role`` and ``content``; ``reply_schema`` is a JSON Schema string."""

    messages: list[dict[str, str]]
    reply_schema: str
    temperature: float
    max_tokens: int

    @property
    def user_message(self) -> str:
        return self.messages[-1]["content"]


type JudgeClient = Callable[[JudgeRequest], str | None]


class JudgeCallError(OSError):
    """A failed judge call. The message is recorded verbatim, even if it is empty."""


@dataclass(frozen=True)
class NamedClient:
    """Any client under a declared identity. Declare another whenever the model or its settings change."""

    identity: str
    client: JudgeClient

    def __call__(self, request: JudgeRequest) -> str | None:
        return self.client(request)


@dataclass(frozen=True)
class PerRowClient:
    """A judge that builds a new client for each row from the row's value in ``column``."""

    column: str
    build: Callable[[object], JudgeClient]
    identity: str | None = None


def is_transient_error(outcome: object) -> bool:
    return isinstance(outcome, Exception) and str(outcome).startswith(
        TRANSIENT_ERROR_PREFIXES
    )


@dataclass(frozen=True)
class RetryPolicy:
    """Retries transient errors up to ``max_calls`` total attempts. Backoff doubles from ``pause`` to ``max_pause``."""

    max_calls: int = 3
    pause: float = 0.5
    max_pause: float = 30.0

    def __post_init__(self) -> None:
        if self.max_calls < 1 or not 0 <= self.pause <= self.max_pause:
            raise ValueError(
                "there must be at least one call, and the pause must be from 0 to its limit"
            )

    def outcomes(
        self, client: JudgeClient, request: JudgeRequest
    ) -> Iterator[str | Exception | None]:
        """Call the client with retries, yielding the reply or error of each attempt."""
        backoff = self.pause
        for retries_left in reversed(range(self.max_calls)):
            try:
                outcome = client(request)
            except Exception as error:
                outcome = error
            yield outcome
            if not retries_left or not is_transient_error(outcome):
                return
            time.sleep(backoff)
            backoff = min(2 * backoff, self.max_pause)


NO_RETRY = RetryPolicy(max_calls=1)


def judge_identity(client: JudgeClient | PerRowClient) -> str | None:
    """Return the client's declared identity, if any. It is never inferred, since introspection can miss settings."""
    identity = getattr(client, "identity", None)
    # Ignore an identity copied by ``functools.wraps``, because the wrapper may change the replies.
    is_inherited = identity == getattr(
        getattr(client, "__wrapped__", None), "identity", None
    )
    return (
        identity
        if identity and isinstance(identity, str) and not is_inherited
        else None
    )


def send_json(
    url: str, body: dict | None, headers: Mapping[str, str], timeout: float
) -> dict:
    """POST ``body`` as JSON, or send a GET if it is None, and return the parsed JSON response."""
    data = None if body is None else json.dumps(body).encode()
    request = urllib.request.Request(
        url, data, {"Content-Type": "application/json", **headers}
    )
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return json.load(response)
    except urllib.error.HTTPError as error:
        raise JudgeCallError(
            f"status {error.code}: {error.read().decode(errors='replace')}"
        ) from error
    except (OSError, http.client.HTTPException) as error:
        cause = getattr(error, "reason", error)
        error_type = (
            "timeout" if isinstance(cause, TimeoutError) else "connection failed"
        )
        raise JudgeCallError(f"{error_type}: {cause}") from error


@dataclass(frozen=True)
class ChatEndpointClient:
    """Calls a chat model behind an OpenAI-compatible endpoint, such as ``http://judge.example:8000/v1``.

    ``key_variable`` names an environment variable on the executors that holds the API key, so that the key itself
    is never part of a task, a plan or a log. Timeouts, lost connections and the statuses 429 and 5xx are retried.
    """

    base_url: str
    model: str
    key_variable: str | None = None
    timeout: float = 120.0
    send: Callable[[str, dict | None, Mapping[str, str], float], dict] = send_json
    retry: RetryPolicy = RetryPolicy()
    check_timeout: float = 10.0

    @property
    def identity(self) -> str:
        return f"{self.model} at {self.base_url.rstrip('/')}"

    def is_ready(self) -> bool:
        """Return whether ``/models`` responds. A 4xx status, such as for a missing API key, still counts as ready."""
        headers = (
            self._authorization()
            if self.key_variable and self.key_variable in os.environ
            else {}
        )
        try:
            self.send(
                f"{self.base_url.rstrip('/')}/models", None, headers, self.check_timeout
            )
        except JudgeCallError as error:
            return str(error).startswith("status 4")
        return True

    def __call__(self, request: JudgeRequest) -> str | None:
        *_, outcome = self.retry.outcomes(self.call_once, request)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    def call_once(self, request: JudgeRequest) -> str | None:
        body = {
            "model": self.model,
            "messages": request.messages,
            "temperature": request.temperature,
            "max_tokens": request.max_tokens,
            "response_format": {
                "type": "json_schema",
                "json_schema": {
                    "name": "assessment",
                    "strict": True,
                    "schema": json.loads(request.reply_schema),
                },
            },
        }
        response = self.send(
            f"{self.base_url.rstrip('/')}/chat/completions",
            body,
            self._authorization(),
            self.timeout,
        )
        return response["choices"][0]["message"]["content"]

    def _authorization(self) -> dict[str, str]:
        return (
            {"Authorization": f"Bearer {os.environ[self.key_variable]}"}
            if self.key_variable
            else {}
        )
