"""The loan web endpoint as a Spark data source.

``spark.read.format("loan_endpoint").option("urls", "<url>,<url>,...").load()``
gives one row per URL with the same columns as the stored raw responses
(``response_id``, ``requested_at``, ``endpoint``, ``http_status``, ``body``),
so the rows go straight into ``starmart.sources.api``. Each URL is one input
partition, fetched by an executor, so pages are requested in parallel and no
body passes through the driver. Non-200 replies are kept (with their status
and body) for the rejects table rather than failing the read.

Every action on the returned DataFrame requests the pages again, so store the
responses once (the raw layer, ``TableStore.replace``) and process the stored
copy.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from starmart.sources.feeds import API_RESPONSES_SCHEMA

_FETCH_SCHEMA = "endpoint string, http_status int, body string, requested_at string"


class _UrlPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class _EndpointReader(DataSourceReader):
    def __init__(self, options: dict):
        self.urls = [u.strip() for u in options.get("urls", "").split(",") if u.strip()]
        self.timeout = float(options.get("timeout", "30"))

    def partitions(self):
        return [_UrlPartition(u) for u in self.urls]

    def read(self, partition):
        import datetime
        import urllib.error
        import urllib.request

        fetched = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
        try:
            with urllib.request.urlopen(partition.url, timeout=self.timeout) as reply:
                status = reply.getcode() or 200
                body = reply.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            status = error.code
            body = error.read().decode("utf-8", "replace")
        yield (partition.url, int(status), body, fetched.isoformat(sep=" "))


class LoanEndpointSource(DataSource):
    """One GET per URL (option ``urls``, comma-separated; ``timeout`` in seconds)."""

    @classmethod
    def name(cls) -> str:
        return "loan_endpoint"

    def schema(self) -> str:
        return _FETCH_SCHEMA

    def reader(self, schema):
        return _EndpointReader(self.options)


def read_endpoint(spark: SparkSession, urls: list[str], timeout: float = 30.0) -> DataFrame:
    """Fetch the URLs (in parallel, on executors) as raw endpoint responses."""
    # The reader classes travel to the executors by value, so the workers need
    # only the standard library, not this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(LoanEndpointSource)
    fetched = (spark.read.format(LoanEndpointSource.name())
               .option("urls", ",".join(urls)).option("timeout", str(timeout)).load())
    requested_at = F.col("requested_at").cast("timestamp_ntz")
    return fetched.select(
        F.xxhash64("endpoint", "requested_at").alias("response_id"),
        requested_at.alias("requested_at"), "endpoint", "http_status", "body",
    ).select(*[F.col(f.name).cast(f.dataType) for f in API_RESPONSES_SCHEMA.fields])
