"""Compute result dates for a stream of date-shift requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightbook.operators.trade_dates import Calendar
from nightbook.reports.trade_dates import apply_shift_requests
from nightbook.schemas import DATE, SHIFT_REQUESTS
from nightbook.streaming.batches import with_trigger

SHIFT_RESULTS = SHIFT_REQUESTS.extended("shift_answers", result_date=DATE)


def stream_trade_date_add(
    requests: DataFrame,
    calendar: Calendar,
    path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each request with its ``result_date`` to the Parquet table at ``path``, exactly once.

    The shift is a chain of stream-static joins, so the query is stateless.
    """
    writer = apply_shift_requests(requests, calendar).writeStream.format("parquet")
    return with_trigger(
        writer.option("checkpointLocation", checkpoint), trigger_interval
    ).start(path)
