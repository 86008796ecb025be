"""Comma-separated files fetched from web addresses.

A table of URLs is fetched on the executors (``mapInPandas``), the fetched
bodies are written once to the shared folder (so a fetch is not repeated by
later passes), any HTTP error fails the job, and the bodies are split into
lines and typed exactly as uploaded delimited files are.
"""

from __future__ import annotations

import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lustra.session import materialize, ship_package
from lustra.sources import uploads

Fetch = Callable[[str, float], tuple[int, bytes]]


def http_get(url: str, timeout: float) -> tuple[int, bytes]:
    """GET with redirects; returns (status, body)."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return getattr(resp, "status", 200) or 200, resp.read()
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read() or b""


class FetchError(RuntimeError):
    """A URL answered with an HTTP error or could not be fetched."""


def fetch_urls(urls: DataFrame, url: str = "url", fetch: Fetch = http_get, timeout: float = 60.0) -> DataFrame:
    """One row per URL: url, status, body (UTF-8 text), error."""
    ship_package(urls.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for u in pdf[url]:
                try:
                    status, body = fetch(u, timeout)
                    out.append((u, int(status), body.decode("utf-8", errors="replace"), None))
                except Exception as exc:  # network failures become rows; the job then fails on them
                    out.append((u, None, None, f"{exc.__class__.__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["url", "status", "body", "error"])

    return urls.select(F.col(url).alias("url")).mapInPandas(run, "url string, status int, body string, error string")


def body_lines(fetched: DataFrame) -> DataFrame:
    """Lines of each body as upload lines (file_id from the URL, path ending in .csv)."""
    lines = F.split(F.regexp_replace("body", r"\r?\n$", ""), r"\r?\n", -1)
    return fetched.select(
        F.xxhash64("url").alias("file_id"), F.concat(F.col("url"), F.lit("#.csv")).alias("path"),
        F.posexplode(lines).alias("pos", "line"),
    ).select("file_id", "path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def ingest_csv_urls(urls: DataFrame, url: str = "url", fetch: Fetch = http_get, timeout: float = 60.0) -> uploads.ParsedUploads:
    """Typed sales rows of every fetched CSV; raises if any URL failed or answered an HTTP error."""
    fetched = materialize(fetch_urls(urls, url, fetch, timeout), "url-fetch")
    bad = fetched.filter(F.col("error").isNotNull() | (F.col("status") >= 400)).select("url", "status", "error").limit(5).collect()
    if bad:
        raise FetchError("; ".join(f"{r['url']}: {r['error'] or 'HTTP ' + str(r['status'])}" for r in bad))
    return uploads.parse_upload_lines(body_lines(fetched))


def file_url(path: str) -> str:
    return "file://" + os.path.abspath(path) if "://" not in path and not path.startswith("file:") else path
