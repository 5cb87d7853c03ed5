"""At-least-once delivery of requests from the executors.

Each request carries a ``request_id`` derived only from its content, so a
retried or rerun request repeats its id and the receiver can drop repeats.
Requests are sent from ``mapInPandas`` tasks in Arrow batches of bounded size;
a failed send is retried with the same id.  The caller supplies ``send``
(``send(request_id, payload) -> None``, raising on failure); it must be
picklable, as it runs on the executors.
"""

from __future__ import annotations

import sys
import time

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Functions of this module run inside Python workers; ship them with the
# task by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECEIPT_SCHEMA = "request_id string, attempts int, delivered boolean, error string, items long"


def request_id(*parts: Column) -> Column:
    """SHA-256 over length-prefixed parts: equal parts give equal ids and
    different parts (in any field) give different ids."""
    pieces = []
    for p in parts:
        text = F.coalesce(p.cast("string"), F.lit(""))
        pieces += [F.octet_length(text).cast("string"), F.lit(":"), F.when(p.isNull(), "~").otherwise("="), text]
    return F.sha2(F.concat(*pieces), 256)


def accept_all(request_id: str, payload: str) -> None:
    """A sender that accepts every request (for dry runs)."""
    return None


def deliver(requests: DataFrame, send=accept_all, id_col: str = "request_id",
            payload_col: str = "payload", attempts: int = 3, backoff_seconds: float = 0.5,
            items_col: str | None = None) -> DataFrame:
    """Send every request at least once; returns one receipt per request.

    The receipts are lazy: delivery happens when they are computed (for
    example by :func:`run_delivery`).  ``items_col`` names a column counting
    what each request carries (rows, updates); receipts repeat it.
    """
    def send_batches(batches):
        import pandas as pd
        for pdf in batches:
            out = []
            items = pdf["_items"] if "_items" in pdf else [1] * len(pdf)
            for rid, payload, n in zip(pdf[id_col], pdf[payload_col], items):
                error = None
                for attempt in range(1, attempts + 1):
                    try:
                        send(rid, payload)
                        error = None
                        break
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                        if attempt < attempts:
                            time.sleep(backoff_seconds * attempt)
                out.append((rid, attempt, error is None, error, int(n)))
            yield pd.DataFrame(out, columns=["request_id", "attempts", "delivered", "error", "items"])

    items = F.col(items_col).cast("long") if items_col else F.lit(1).cast("long")
    return requests.select(id_col, payload_col, items.alias("_items")).mapInPandas(send_batches, RECEIPT_SCHEMA)


def run_delivery(requests: DataFrame, send=accept_all, **kwargs) -> dict:
    """Deliver and return counts: requests, delivered, failed, and the items
    the delivered requests carried.  Fails if any request could not be
    delivered after its retries."""
    receipts = deliver(requests, send, **kwargs)
    summary = receipts.agg(F.count(F.lit(1)).alias("requests"),
                           F.count_if("delivered").alias("delivered"),
                           F.sum(F.when(F.col("delivered"), F.col("items"))).alias("items")).first()
    result = {"requests": summary["requests"], "delivered": summary["delivered"],
              "failed": summary["requests"] - summary["delivered"], "items": summary["items"] or 0}
    if result["failed"]:
        raise RuntimeError(f"{result['failed']} requests could not be delivered")
    return result
