"""Stub judge clients for dry runs. They are free and deterministic; their verdicts are not real assessments."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from claimsift.functions.replies import CONFIDENCE_LEVELS
from claimsift.models.availability import is_ready
from claimsift.models.clients import (
    JudgeCallError,
    JudgeClient,
    JudgeRequest,
    NamedClient,
    PerRowClient,
    judge_identity,
)


def _reply(label: int, confidence: str, rationale: str) -> str:
    fields = {
        "llm_green_suggested": label,
        "llm_confidence": confidence,
        "llm_rationale": rationale,
    }
    return json.dumps(fields, separators=(",", ":"))


@dataclass(frozen=True)
class LengthJudge:
    """Derives replies from message length // ``divisor``. 10% each time out, are truncated or violate the schema."""

    divisor: int = 1

    @property
    def identity(self) -> str:
        return f"dry run by length over {self.divisor}"

    def __call__(self, request: JudgeRequest) -> str:
        length = len(request.user_message) // self.divisor
        failure_mode = length % 10
        if failure_mode == 0:
            raise TimeoutError("timeout")
        confidence = "certain" if failure_mode == 2 else CONFIDENCE_LEVELS[length % 3]
        reply = _reply(length % 2, confidence, request.user_message[:40])
        return reply[: len(reply) // 2] if failure_mode == 1 else reply


def _generate_valid_reply(request: JudgeRequest) -> str:
    """Return a valid reply with rationale ``resumed``, labeled by the length of the claim after the header line."""
    _, _, claim = request.user_message.partition("\n")
    return _reply(len(claim) % 2, "low", "resumed")


unreliable_judge = LengthJudge()
reliable_judge = NamedClient("dry run without failures", _generate_valid_reply)


def unreachable_judge(request: JudgeRequest) -> str:
    """Simulate an outage by refusing every connection."""
    raise ConnectionRefusedError("connection refused")


@dataclass
class ScriptedEndpoint:
    """Simulates outages of ``client``. Readiness checks consume ``checks`` in order, then fall back to ``stays_up``."""

    client: JudgeClient
    checks: list[bool] = field(default_factory=list)
    stays_up: bool = False

    @property
    def identity(self) -> str | None:
        return judge_identity(self.client)

    def is_ready(self) -> bool:
        is_up = self.checks.pop(0) if self.checks else self.stays_up
        return is_up and is_ready(self.client)

    def __call__(self, request: JudgeRequest) -> str | None:
        is_up = self.checks[0] if self.checks else self.stays_up
        return self.client(request) if is_up else unreachable_judge(request)


def _make_replay_client(recorded: list[dict] | None) -> JudgeClient:
    outcomes = iter(recorded or ())

    def replay_next_outcome(request: JudgeRequest) -> str | None:
        outcome = next(outcomes, {"error": "timeout"})
        if outcome["error"] is not None:
            raise JudgeCallError(outcome["error"])
        return outcome["raw_response"]

    return replay_next_outcome


# Replays the responses and errors in each claim's ``recorded`` column, then times out once they are exhausted.
REPLAYED_JUDGE = PerRowClient(
    "recorded", _make_replay_client, "dry run with recorded replies"
)
