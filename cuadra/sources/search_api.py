"""Live payment search as a Spark data source.

``spark.read.format("payment_search")`` cuts the requested creation-time range into
disjoint slices with a bounded number of payments each, and every task pages through its own slice
from offset 0 until the first empty page, as the provider's search API expects. Each
fetched page becomes one row shaped like the landed ``search_pages`` table, so the page
walk (:func:`cuadra.sources.pages.payment_search_scan`) and the ingest rules apply to
live and landed pages alike.

The HTTP call is injected: option ``fetcher`` names a callable as ``"module:function"``,
importable on the executors, taking ``(slice_from, slice_to, offset, limit)`` and
returning ``(http_status, body)``. Rate-limit and server errors and truncated answers are
retried a few times; after that the task fails and Spark retries it. Options are never logged.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SEARCH_PAGES_DDL = ("page_id bigint, slice_from string, slice_to string, page_offset int, page_limit int, "
                    "fetched_at timestamp, http_status int, body string")
DEFAULT_PAGE_LIMIT = 1000
DEFAULT_OFFSET_LABEL = "-04:00"
RETRY_STATUSES = {429, 500, 502, 503, 504}
PAGE_ID_STRIDE = 1 << 32
#: Slices with more payments are halved, so that none keeps one task busy for long.
DEFAULT_SLICE_PAYMENTS = 20_000
_MS = dt.timedelta(milliseconds=1)


def bound_text(ts: dt.datetime, offset_label: str = DEFAULT_OFFSET_LABEL) -> str:
    """A wall clock as the search bound text: milliseconds and the offset label."""
    return ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}" + offset_label


def time_slices(start: dt.datetime, end: dt.datetime, n: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """``n`` disjoint inclusive slices of whole milliseconds covering ``[start, end]``."""
    total = (end - start) // _MS + 1
    n = max(1, min(n, total))
    return [(start + i * total // n * _MS, start + ((i + 1) * total // n - 1) * _MS) for i in range(n)]


def open_slices(start: dt.datetime, end: dt.datetime, clock: dt.datetime, n: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """Like :func:`time_slices`, but what lies after ``clock`` is one slice, since few payments do."""
    if not start <= clock < end:
        return time_slices(start, end, n)
    clock = start + (clock - start) // _MS * _MS
    return time_slices(start, clock, n) + time_slices(clock + _MS, end, 1)


def halved(slices: list[tuple[dt.datetime, dt.datetime]], count: Callable[[dt.datetime, dt.datetime], int | None],
           most: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """The slices in order, each halved until it holds at most ``most`` payments or one millisecond."""
    done, waiting = [], slices[::-1]
    while waiting:
        start, end = waiting.pop()
        if end > start and (count(start, end) or 0) > most:
            waiting += time_slices(start, end, 2)[::-1]
        else:
            done.append((start, end))
    return done


@dataclass
class SlicePartition(InputPartition):
    index: int
    slice_from: str
    slice_to: str


def _answer(body: str) -> tuple[int | None, int | None]:
    """How many payments an answer holds and how many the search has in all.

    None instead of the first if the answer is truncated or no list of results, and instead
    of the second if it isn't said.
    """
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None, None
    results, paging = (doc.get("results"), doc.get("paging")) if isinstance(doc, dict) else (None, None)
    total = paging.get("total") if isinstance(paging, dict) else None
    return len(results) if isinstance(results, list) else None, total if isinstance(total, int) else None


class PaymentSearchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        start = dt.datetime.fromisoformat(self.options["start"])
        end = dt.datetime.fromisoformat(self.options.get("end", dt.datetime.max.isoformat()))
        label = self.options.get("offset_label", DEFAULT_OFFSET_LABEL)
        clock = dt.datetime.now(dt.datetime.strptime(label, "%z").tzinfo).replace(tzinfo=None)

        def payments(start: dt.datetime, end: dt.datetime) -> int | None:
            return _answer(self._page(bound_text(start, label), bound_text(end, label), 0, 1)[1])[1]

        slices = halved(open_slices(start, end, clock, int(self.options.get("slices", 8))), payments,
                        int(self.options.get("slice_payments", DEFAULT_SLICE_PAYMENTS)))
        return [SlicePartition(i, bound_text(lo, label), bound_text(hi, label)) for i, (lo, hi) in enumerate(slices)]

    def _page(self, slice_from: str, slice_to: str, offset: int, limit: int) -> tuple[int, str, int]:
        """Status, text and number of payments of one answer, after retries."""
        module, name = self.options["fetcher"].split(":")
        fetch = getattr(importlib.import_module(module), name)
        pause = float(self.options.get("retry_pause_seconds", 1.0))
        for attempt in range(int(self.options.get("max_attempts", 3))):
            status, body = fetch(slice_from, slice_to, offset, limit)
            found = _answer(body)[0] if status == 200 else None
            if found is not None or (status != 200 and status not in RETRY_STATUSES):
                break
            time.sleep(pause * (attempt + 1))
        if status != 200:
            raise OSError(f"payment search failed with status {status} at offset {offset}")
        if found is None:
            raise OSError(f"payment search gave an unreadable answer at offset {offset}")
        return status, body, found

    def read(self, partition: SlicePartition):
        limit = int(self.options.get("page_limit", DEFAULT_PAGE_LIMIT))
        for page in count():
            status, body, found = self._page(partition.slice_from, partition.slice_to, page * limit, limit)
            yield (partition.index * PAGE_ID_STRIDE + page, partition.slice_from, partition.slice_to, page * limit, limit,
                   dt.datetime.now(dt.timezone.utc), status, body)
            if found == 0:
                return


class PaymentSearchDataSource(DataSource):
    """Data source ``payment_search``: options start, end (none: open), fetcher, slices, slice_payments, page_limit."""

    @classmethod
    def name(cls):
        return "payment_search"

    def schema(self):
        return SEARCH_PAGES_DDL

    def reader(self, schema):
        return PaymentSearchReader(dict(self.options))


def register(spark) -> None:
    """Make ``spark.read.format("payment_search")`` available in this session."""
    spark.dataSource.register(PaymentSearchDataSource)


def searcher(spark, fetcher: str, **options):
    """A function of (start, end) that returns the pages of payments created in that range."""
    register(spark)

    def search(start: dt.datetime, end: dt.datetime):
        return (spark.read.format("payment_search").options(**options)
                .options(fetcher=fetcher, start=start.isoformat(), end=end.isoformat()).load())

    return search
