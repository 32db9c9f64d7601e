"""Bulk connector for an SDMX 2.1 REST provider.

A request is a dataset and a dotted series key (``Q.CP_MEUR.PAID+RECV.S13.D1.NSA.PL``),
with optional period bounds. A key naming too many combinations is split along as many
dimensions as it takes, in Spark expressions, so chunking runs beside the data. Chunks are
spread over ``concurrency`` tasks; each task fetches its chunks one after another with
exponential backoff, so ``concurrency`` caps the open connections to the provider.

Every attempt becomes one event row; the reply body rides along on successful attempts.
The attempts are written once to the shared folder before anything reads them, so a
retried or recomputed stage never fetches again.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_COMBINATIONS = 50
RETRIES = 3
BACKOFF_SECONDS = 1.0

REQUEST_COLUMNS = ("request_id", "agency", "dataset", "key", "params")

ATTEMPT_SCHEMA = (
    "request_id long, chunk_no int, attempt int, agency string, dataset string, key string, "
    "params_json string, status int, url string, ok boolean, error string, started_at timestamp_ntz, "
    "content binary"
)


def split_requests(requests: DataFrame, max_combinations: int = MAX_COMBINATIONS) -> DataFrame:
    """One row per chunk of a request: ``chunk_no`` and the chunk's ``key``.

    A limit on combinations is spent from the last slot of the key to the first: each slot
    takes as many of its codes at once as the rest of the limit allows, at least one. So all
    slots may be cut, no chunk exceeds the limit, and the chunks together name each series
    once. An empty slot is a wildcard and counts as one code.
    """
    slots = F.transform(F.split("key", r"\.", -1), lambda slot: F.split(slot, r"\+", -1))
    start = F.struct(F.lit(max_combinations).cast("long").alias("left"), F.array(F.lit("")).alias("keys"))

    def add_slot(done: Column, codes: Column) -> Column:
        take = F.greatest(F.lit(1), F.least(done["left"], F.size(codes))).cast("int")
        runs = F.transform(F.sequence(F.lit(1), F.size(codes), take), lambda i: F.array_join(F.slice(codes, i, take), "+"))
        keys = F.flatten(F.transform(runs, lambda run: F.transform(done["keys"], lambda key: F.concat(F.lit("."), run, key))))
        return F.struct(F.floor(done["left"] / take).alias("left"), keys.alias("keys"))

    chunks = F.aggregate(F.reverse(slots), start, add_slot, lambda done: done["keys"])
    columns = [c for c in requests.columns if c != "key"]
    return requests.select(*columns, F.posexplode(chunks).alias("chunk_no", "chunk")).select(
        *columns, "chunk_no", F.substring("chunk", 2, 1 << 30).alias("key"))


@dataclass(frozen=True)
class Reply:
    """What the provider answered: HTTP status and body."""

    status: int | None
    content: bytes | None


class HttpTransport:
    """SDMX 2.1 REST over HTTP: ``{base}/data/{agency},{dataset},{version}/{key}?{params}``."""

    def __init__(self, base_url: str, version: str = "1.0", timeout: float = 60.0):
        self.base_url = base_url.rstrip("/")
        self.version = version
        self.timeout = timeout

    def url(self, agency: str, dataset: str, key: str, params: Mapping[str, str]) -> str:
        query = urllib.parse.urlencode(sorted(params.items()))
        return f"{self.base_url}/data/{agency},{dataset},{self.version}/{key}" + (f"?{query}" if query else "")

    def get(self, agency: str, dataset: str, key: str, params: Mapping[str, str], attempt: int) -> Reply:
        try:
            with urllib.request.urlopen(self.url(agency, dataset, key, params), timeout=self.timeout) as r:
                return Reply(r.status, r.read())
        except urllib.error.HTTPError as e:
            return Reply(e.code, None)


def has_observations(content: bytes | None) -> bool:
    """A reply carries data: an SDMX-ML message with an observation, or a CSV body with a
    non-blank line after its header."""
    if not content:
        return False
    body = content.lstrip(b"\xef\xbb\xbf \t\r\n")
    if body.startswith(b"<"):
        return b"Obs" in body
    lines = [ln for ln in body.split(b"\n") if ln.strip()]
    return len(lines) >= 2


def _params(text: str | None) -> dict[str, str]:
    import json

    return {} if not text else {str(k): str(v) for k, v in json.loads(text).items() if v is not None}


def _attempts(transport, retries: int, backoff: float):
    """The per-task fetch loop for ``mapInPandas``: every chunk is tried until a reply
    with data arrives or ``retries`` retries are spent, waiting ``backoff * 2**(n-1)``
    seconds after the n-th failure."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                params = _params(r.params_json)
                url = transport.url(r.agency, r.dataset, r.key, params)
                for attempt in range(1, retries + 2):
                    started = pd.Timestamp.now()
                    status, content, error = None, None, None
                    try:
                        reply = transport.get(r.agency, r.dataset, r.key, params, attempt)
                        status, content = reply.status, reply.content
                        if status != 200:
                            error = f"HTTPError: server replied {status}"
                        elif not has_observations(content):
                            error = "empty reply"
                    except Exception as e:  # a failed attempt is an event, not a task failure
                        error = f"{type(e).__name__}: {e}"
                    ok = error is None
                    out.append(
                        (r.request_id, r.chunk_no, attempt, r.agency, r.dataset, r.key, r.params_json, status, url, ok,
                         error, started, content if ok else None)
                    )
                    if ok:
                        break
                    if attempt <= retries and backoff > 0:
                        time.sleep(backoff * 2 ** (attempt - 1))
            yield pd.DataFrame(
                out,
                columns=["request_id", "chunk_no", "attempt", "agency", "dataset", "key", "params_json", "status",
                         "url", "ok", "error", "started_at", "content"],
            ).astype({"status": "Int32"})

    return run


def fetch_series(
    requests: DataFrame,
    transport,
    max_combinations: int = MAX_COMBINATIONS,
    retries: int = RETRIES,
    backoff: float = BACKOFF_SECONDS,
    concurrency: int = 8,
) -> DataFrame:
    """Every fetch attempt of every chunk of ``requests``, lazily.

    ``requests`` has ``request_id``, ``agency``, ``dataset``, ``key`` and ``params``
    (a map of query parameters such as ``startPeriod``). ``transport`` has
    ``url(agency, dataset, key, params)`` and ``get(agency, dataset, key, params, attempt)``
    returning a :class:`Reply`; it is pickled to the executors. A reply that is not a
    200, or has no observations, is a failed attempt. ``event_id`` is a 64-bit hash of
    request, chunk and attempt.

    Store the result with :func:`fetch_to_tables` before reading it twice: each
    evaluation of this frame calls the provider.
    """
    chunks = split_requests(requests.select(*REQUEST_COLUMNS), max_combinations).select(
        "request_id", "chunk_no", "agency", "dataset", "key", F.to_json("params").alias("params_json")
    )
    fetched = chunks.repartition(concurrency).mapInPandas(_attempts(transport, retries, backoff), ATTEMPT_SCHEMA)
    return fetched.select(
        F.xxhash64("request_id", "chunk_no", "attempt").alias("event_id"),
        "request_id",
        "chunk_no",
        "dataset",
        "agency",
        "key",
        F.from_json("params_json", "map<string,string>").alias("params"),
        "status",
        "url",
        "ok",
        "error",
        "attempt",
        "started_at",
        "content",
    )


def fetch_to_tables(
    spark: SparkSession,
    requests: DataFrame,
    transport,
    path: str,
    **options,
) -> tuple[DataFrame, DataFrame]:
    """Fetch once, store every attempt under ``path``, and return ``(events, payloads)``
    read from the stored attempts: the event log without bodies, and one payload per
    successful attempt with ``payload_id`` equal to its ``event_id``."""
    attempts = fetch_series(requests, transport, **options)
    attempts.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(attempts.schema).parquet(path)
    events = stored.drop("content")
    payloads = stored.where("ok").select(
        F.col("event_id").alias("payload_id"),
        "event_id",
        "agency",
        "dataset",
        F.col("started_at").alias("fetched_at"),
        "content",
    )
    return events, payloads
