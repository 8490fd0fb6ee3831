"""Run planned searches against FHIR servers in parallel across executors."""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from http.client import HTTPException
from time import sleep
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from carestrata.schemas import API_RESPONSE_SCHEMA, FOLDER_KEY
from carestrata.session import get_task_count
from carestrata.sources.scratch import materialize

Transport = Callable[[str], str]

_CALL = pa.schema(
    {
        "feed_id": pa.int64(),
        "resource_type": pa.string(),
        "batch_date": pa.date32(),
        "page_number": pa.int32(),
        "api_url_or_params": pa.string(),
        "extraction_timestamp": pa.string(),
        "body": pa.string(),
        "error_message": pa.string(),
    }
)


def http_transport(
    timeout: float = 30, retry_delays: tuple[float, ...] = (2, 4)
) -> Transport:
    """Create an HTTP GET transport for FHIR JSON.

    Errors and truncated responses are retried after each of the ``retry_delays``, in seconds.
    """

    def send_request(request: Request) -> str:
        with urlopen(request, timeout=timeout) as response:
            body = response.read().decode()
        json.loads(body)
        return body

    def fetch_with_retries(url: str) -> str:
        request = Request(url, headers={"Accept": "application/fhir+json"})
        if request.type not in ("http", "https"):
            raise ValueError(f"refusing to follow a link to {url}")
        for delay in retry_delays:
            try:
                return send_request(request)
            except (OSError, HTTPException, ValueError):
                sleep(delay)
        return send_request(request)

    return fetch_with_retries


def fetch_pages(
    plan: DataFrame, run_at: datetime, transport: Transport | None = None
) -> DataFrame:
    """Paginate through every search in ``plan`` and return one API response row per call.

    A failed call ends its search with an ``error_message`` without affecting other searches.
    Responses are materialized so that downstream jobs never repeat the requests. The task
    function is a closure, so executors do not need this package installed.
    """
    fetch = transport or http_transport()

    def get_next_url(body: str) -> str | None:
        links = json.loads(body).get("link") or []
        return {link.get("relation"): link.get("url") for link in reversed(links)}.get(
            "next"
        )

    def paginate(search: dict) -> Iterator[dict]:
        bounds = [search["lower_bound"], search["upper_bound"]]
        query = {
            "_count": search["page_size"],
            "_lastUpdated": bounds,
            "_sort": "_lastUpdated",
        }
        url = f"{search['search_url']}?{urlencode(query, doseq=True)}"
        visited_urls = set()
        for page_number in itertools.count(1):
            now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
            record = dict(
                page_number=page_number, api_url_or_params=url, extraction_timestamp=now
            )
            try:
                if url in visited_urls:
                    raise ValueError("the next links run in a circle")
                visited_urls.add(url)
                record["body"] = fetch(url)
                url = get_next_url(record["body"])
            except Exception as error:
                record.update(
                    body=None, error_message=f"{type(error).__name__}: {error}"
                )
                url = None
            yield search | record
            if not url:
                return

    def run_searches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for search in batch.to_pylist():
                for record in paginate(search):
                    yield pa.RecordBatch.from_pylist([record], _CALL)

    schema = ", ".join(f"{name} {API_RESPONSE_SCHEMA[name]}" for name in _CALL.names)
    searches = plan.repartition(get_task_count(plan.sparkSession), *FOLDER_KEY)
    responses = searches.mapInArrow(run_searches, schema)
    return materialize(
        responses.withColumn("run_at", lit(run_at)).select(*API_RESPONSE_SCHEMA)
    )
