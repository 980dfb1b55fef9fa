"""Skew-resistant deduplication for streams where one row may be heavily duplicated.

A plain ``dropDuplicates`` would shuffle all those duplicates to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row only in the first micro-batch that contains it. Requires update mode.

    Partial aggregation combines duplicates before the shuffle. ``current_timestamp`` identifies
    the micro-batch because it is constant within a batch, including on retries.
    """
    timestamped_df = df.withColumn("_batch", F.current_timestamp())
    is_new = (F.min("_batch") == F.max("_batch")).alias("_is_new")
    return (
        timestamped_df.groupBy(*df.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )
