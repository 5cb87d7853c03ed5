"""Records pulled from a paged remote API on the executors.

The caller supplies ``fetch(slice, fields, since)``, returning an iterable of
record dictionaries for one slice of the data (a key range, a time window).
Each slice is one input partition of a Python data source, so slices are
fetched in parallel by executor tasks and nothing passes through the driver.
Values land as text: JSON booleans as 'true'/'false', None as NULL.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

# Functions of this module run inside Python workers; ship them with the
# task by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def as_text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"))
    return str(value)


class SlicePartition(InputPartition):
    def __init__(self, value: str):
        self.value = value


def extract_records(spark: SparkSession, fetch, fields, slices, since: str | None = None,
                    name: str = "quarry_api_extract") -> DataFrame:
    """All records of every slice as an all-text table with the slice label.

    ``since``, when given, is passed to ``fetch`` so the remote side can
    filter (a high-water mark); callers should still apply the same filter to
    the result, since a remote filter cannot be verified here.
    """
    fields = list(fields)
    slice_list = [str(s) for s in slices]
    schema = StructType([StructField(f, StringType()) for f in fields] + [StructField("slice", StringType())])

    class SliceReader(DataSourceReader):
        def partitions(self):
            return [SlicePartition(s) for s in slice_list]

        def read(self, partition):
            for record in fetch(partition.value, fields, since):
                yield tuple(as_text(record.get(f)) for f in fields) + (partition.value,)

    class SliceSource(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return schema

        def reader(self, schema):
            return SliceReader()

    spark.dataSource.register(SliceSource)
    return spark.read.format(name).load()


def fetch_pages(requests: DataFrame, fetch: Callable[[dict], str], keep, answer: str = "payload") -> DataFrame:
    """The ``keep`` columns of every request with the page that answers it, as text.

    ``fetch`` gets one request's columns as a dictionary and runs in the tasks that hold
    the requests.  A lost task calls it again, so a request may be sent more than once.
    """
    keep = list(keep)
    schema = StructType([*requests.select(*keep).schema, StructField(answer, StringType())])

    def answered(request: Row) -> tuple:
        return *(request[c] for c in keep), fetch(request.asDict())

    # Pages may be large, and a worker holds an Arrow batch of them several times over.  Rows
    # of an RDD come and go in batches of a few megabytes.
    return requests.sparkSession.createDataFrame(requests.rdd.map(answered), schema)
