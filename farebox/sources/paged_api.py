"""Offset-paged JSON APIs as a Spark data source.

``spark.read.format("paged_api")`` fetches pages in parallel: the first page (read on
the driver) reports the total, and every executor task then fetches its own range of
offsets.  When the API reports no total, pages are requested in waves until a wave ends
with an empty page.  Records are taken from the list at ``selector`` and typed by the
schema given to the reader.  URLs are templates with ``{offset}`` and ``{limit}``; any
scheme ``urllib`` supports works (``https://``, ``file://``), with optional headers and
a bearer token.

Usage::

    register(spark)
    products = (spark.read.format("paged_api")
                .option("url", "https://api.example.com/products?limit={limit}&skip={offset}")
                .option("selector", "products").option("page_size", 30).option("total_path", "total")
                .schema("id long, title string, brand string, price double").load())
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

PAGES_PER_TASK = 8
WAVE_PAGES = 64


class PageRange(InputPartition):
    def __init__(self, offsets: list[int]):
        self.offsets = offsets


def fetch_page(url_template: str, offset: int, limit: int, headers: dict[str, str]) -> dict:
    """One page as parsed JSON; a body that is not JSON raises ``ValueError``."""
    url = url_template.format(offset=offset, limit=limit)
    request = urllib.request.Request(url, headers=headers)
    with urllib.request.urlopen(request, timeout=60) as response:
        body = response.read().decode("utf-8")
    try:
        return json.loads(body)
    except json.JSONDecodeError as exc:
        raise ValueError(f"page at offset {offset} is not valid JSON") from exc


def _path(doc, dotted: str):
    for part in dotted.split("."):
        if not isinstance(doc, dict):
            return None
        doc = doc.get(part)
    return doc


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self.url = options["url"]
        self.selector = options.get("selector", "")
        self.limit = int(options.get("page_size", "30"))
        self.total_path = options.get("total_path")
        self.headers = json.loads(options.get("headers", "{}"))
        if options.get("token"):
            self.headers["Authorization"] = f"Bearer {options['token']}"
        self.fields = [f.name for f in schema.fields]

    def _records(self, page: dict) -> list:
        records = _path(page, self.selector) if self.selector else page
        return records or []

    def partitions(self) -> list[PageRange]:
        first = fetch_page(self.url, 0, self.limit, self.headers)
        if not self._records(first):
            return [PageRange([0])]
        if self.total_path:
            total = _path(first, self.total_path)
            if total is None:
                raise ValueError(f"the first page has no '{self.total_path}' field")
            offsets = list(range(0, int(total), self.limit))
        else:
            offsets = self._probe_waves()
        return [PageRange(offsets[i : i + PAGES_PER_TASK]) for i in range(0, len(offsets), PAGES_PER_TASK)]

    def _probe_waves(self) -> list[int]:
        """Without a total: find the first empty page by doubling, then bisecting."""
        def empty(o: int) -> bool:
            return not self._records(fetch_page(self.url, o, self.limit, self.headers))

        hi = WAVE_PAGES
        while not empty(hi * self.limit):
            hi *= 2
        lo = hi // 2 if hi > WAVE_PAGES else 0
        while lo + 1 < hi:
            mid = (lo + hi) // 2
            if empty(mid * self.limit):
                hi = mid
            else:
                lo = mid
        return [p * self.limit for p in range(hi)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for offset in partition.offsets:
            records = self._records(fetch_page(self.url, offset, self.limit, self.headers))
            if not records:
                return
            for r in records:
                yield tuple(r.get(f) if isinstance(r, dict) else None for f in self.fields)


class PagedApiDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return self.options.get("schema", "value string")

    def reader(self, schema: StructType) -> PagedApiReader:
        return PagedApiReader(dict(self.options), schema)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(PagedApiDataSource)
