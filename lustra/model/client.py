"""The model-client protocol the caller supplies.

A client factory is a picklable callable returning an ordered list of
clients; executors call it once per partition, so credentials and network
sessions are created where the calls happen and never enter a DataFrame.
The first client is the primary; the others are fallbacks in list order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Protocol


@dataclass(frozen=True)
class Request:
    prompt: str
    system: str = ""
    temperature: float = 0.0
    max_tokens: int = 4096
    images: tuple[tuple[bytes, str], ...] = field(default_factory=tuple)  # (bytes, media type)


@dataclass(frozen=True)
class Reply:
    text: str
    input_tokens: int
    output_tokens: int
    provider: str
    model: str
    cost_usd: float | None = None


class ModelClient(Protocol):
    provider: str
    model: str
    supports_vision: bool

    def complete(self, request: Request) -> Reply: ...


ClientFactory = Callable[[], Sequence[ModelClient]]


class ModelCallError(RuntimeError):
    """A client failed to answer a request."""


def chain_name(clients: Sequence[ModelClient]) -> str:
    """Stable text naming a client chain, part of every cache key."""
    return ",".join(f"{c.provider}/{c.model}" for c in clients)
