"""Start streaming queries with an available-now or processing-time trigger."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_stream(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that saves its progress to ``checkpoint`` and resumes from it.

    By default, process all available data and block until the query stops, raising if a batch fails.
    With a ``trigger_interval`` such as ``"3 minutes"``, the query keeps running in the background.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_interval:
        return writer.trigger(processingTime=trigger_interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
