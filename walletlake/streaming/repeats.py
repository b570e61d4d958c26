"""Streaming deduplication."""

from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit only the first occurrence of each distinct row in a stream. Nulls compare as equal.

    Spark's streaming `dropDuplicates` shuffles all duplicates of a row to the same task, so a producer stuck
    in a retry loop would cause skew. To limit this, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(batches):
        import pyarrow

        for batch in batches:
            table = pyarrow.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()
