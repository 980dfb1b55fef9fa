"""Replay archived data through a streaming job to rebuild its tables or test a change."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.incremental.batches import split_range
from tillhouse.operators.frames import union_all
from tillhouse.streaming.job import StreamJob, read_stream

REPLAY_STEPS = 2


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def process_arrivals(job: StreamJob, *input_dfs: DataFrame) -> None:
    """Append one DataFrame to each stream's input directory and run the job until caught up."""
    streams = []
    for index, (df, schema) in enumerate(zip(input_dfs, job.schemas, strict=True)):
        input_dir = f"{job.root}/_inbox/{index}"
        df.write.mode("append").parquet(input_dir)
        streams.append(read_stream(job.spark, input_dir, schema))
    await_queries(job.start(*streams))


def replay(
    job: StreamJob,
    *archives: DataFrame,
    clock: Column | None = None,
    steps: int = REPLAY_STEPS,
) -> DataFrame:
    """Replay archives through a new job in arrival order and return its result.

    ``clock`` is an integer column that defines the order and defaults to ``received_at``. Its range
    is split into ``steps`` equal intervals, and the job resumes from its checkpoint for each.
    """
    clock = F.unix_micros("received_at") if clock is None else clock
    clock_values = union_all(
        archive.select(clock.alias("tick")) for archive in archives
    )
    intervals = split_range(
        *clock_values.agg(F.min("tick"), F.max("tick")).first(), steps
    )
    for start, end in intervals:
        process_arrivals(
            job,
            *(archive.filter((clock >= start) & (clock < end)) for archive in archives),
        )
    job.finish()
    return job.result()
