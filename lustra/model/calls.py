"""Model calls as a Spark job.

Each input row is one request. ``mapInArrow`` runs the calls on the
executors: every partition builds its client chain once from the factory and
works through its rows with a small thread pool, so the cluster's
concurrency is bounded by partitions x threads. A request is tried on the
primary client, then on the fallbacks in order, until one succeeds (and, for
structured requests, until the reply validates). Output rows carry the reply,
who answered, token counts, latency and ``_error``. Only some requests at a time
leave the batch that Spark hands over, so prompts and replies don't pile up.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lustra.model.client import ClientFactory, ModelCallError, Reply, Request
from lustra.session import ship_package

REPLY_SCHEMA = (
    "reply string, provider string, model string, input_tokens bigint, output_tokens bigint, "
    "cost_usd double, latency_ms double, called_at timestamp_ntz, attempts int, _error string"
)

REPLY_TYPES = {
    "reply": pa.string(), "provider": pa.string(), "model": pa.string(), "input_tokens": pa.int64(), "output_tokens": pa.int64(),
    "cost_usd": pa.float64(), "latency_ms": pa.float64(), "called_at": pa.timestamp("us"), "attempts": pa.int32(), "_error": pa.string(),
}
#: Requests that each thread gets at a time.
TURN = 16


def _call_one(clients, req: Request, validate: Callable[[str], bool] | None, vision: bool) -> dict:
    last = "no client available"
    attempts = 0
    for c in clients:
        if vision and not getattr(c, "supports_vision", False):
            continue
        attempts += 1
        t0 = time.perf_counter()
        try:
            rep: Reply = c.complete(req)
        except Exception as exc:  # a failing provider moves the request to the next client
            last = f"{c.provider}/{c.model}: {exc.__class__.__name__}: {exc}"
            continue
        if validate is not None and not validate(rep.text):
            last = f"{c.provider}/{c.model}: reply failed validation"
            continue
        return {
            "reply": rep.text, "provider": rep.provider, "model": rep.model,
            "input_tokens": int(rep.input_tokens), "output_tokens": int(rep.output_tokens), "cost_usd": rep.cost_usd,
            "latency_ms": (time.perf_counter() - t0) * 1000.0, "called_at": dt.datetime.now(),
            "attempts": attempts, "_error": None,
        }
    return {
        "reply": None, "provider": None, "model": None, "input_tokens": 0, "output_tokens": 0, "cost_usd": None,
        "latency_ms": 0.0, "called_at": dt.datetime.now(), "attempts": attempts, "_error": last,
    }


def complete(
    requests: DataFrame,
    factory: ClientFactory,
    keep: list[str],
    prompt: str = "prompt",
    system: str = "",
    temperature: float = 0.0,
    max_tokens: int = 4096,
    images: str | None = None,
    media_types: str | None = None,
    validate: Callable[[str], bool] | None = None,
    threads: int = 4,
) -> DataFrame:
    """One output row per request row: the ``keep`` columns plus the reply fields.

    With ``images`` (a binary column) and ``media_types``, the request goes
    only to clients that accept images; a chain without one fails before any
    call is made.
    """
    ship_package(requests.sparkSession)
    vision = images is not None
    if vision:
        if not any(getattr(c, "supports_vision", False) for c in factory()):
            raise ModelCallError("no client in the chain accepts images")
    cols = [*keep, prompt] + ([images, media_types] if vision else [])
    src = requests.select(*[F.col(c) for c in cols])
    schema_keep = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.select(*keep).schema.fields)
    out_schema = (schema_keep + ", " if schema_keep else "") + REPLY_SCHEMA

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clients = list(factory())
        size = TURN * max(1, threads)
        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            for batch in batches:
                for at in range(0, batch.num_rows, size):
                    kept, sent = (batch.slice(at, size).columns[part] for part in (slice(len(keep)), slice(len(keep), None)))
                    reqs = []
                    for text, *image in zip(*(c.to_pylist() for c in sent), strict=True):
                        imgs = (tuple(image),) if vision and image[0] is not None else ()
                        reqs.append(Request(text or "", system, temperature, max_tokens, imgs))
                    results = list(pool.map(lambda r: _call_one(clients, r, validate, vision), reqs))
                    replies = [pa.array([r[name] for r in results], kind) for name, kind in REPLY_TYPES.items()]
                    yield pa.RecordBatch.from_arrays([*kept, *replies], [*keep, *REPLY_TYPES])

    return src.mapInArrow(run, out_schema)
