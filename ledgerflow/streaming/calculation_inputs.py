"""Calculation documents upserted into the wide table as they arrive on a stream.

Each micro-batch is one load: its accepted documents, newest version per id, pivoted on the
batch's attribute names and merged into the table (columns grow, nothing is deleted). A
matched row is updated only by a version that is at least as new and differs, so late files don't
bring back old values and replaying a batch leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans import calculation_inputs as ci


def merge_document_batch(batch_raw: DataFrame, table_path: str) -> None:
    spark = batch_raw.sparkSession
    docs = ci.accepted_documents(batch_raw)
    bounds = docs.agg(F.min(F.to_date("last_modified_date")), F.max(F.to_date("last_modified_date"))).first()
    if bounds[0] is None:
        return
    lo, hi = bounds[0], bounds[1] + dt.timedelta(days=1)
    batch, _ = ci.batch_rows(docs, lo, hi)
    ci.merge_into_target(spark, table_path, batch, dt.datetime.combine(hi, dt.time()), keep_newer=True)


def start_calculation_stream(documents: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def apply(batch: DataFrame, _batch_id: int) -> None:
        merge_document_batch(batch, table_path)

    writer = documents.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
