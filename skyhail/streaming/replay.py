"""Replay of an archived topic in message timestamp order, e.g. for a backfill."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros

from skyhail.streaming.topics import FolderTopic


def replay(
    archive_df: DataFrame, topic: FolderTopic, instalments: int
) -> Iterator[int]:
    """Append the messages to ``topic`` unchanged, in batches covering equal ``msg_time`` windows.

    Yields each 1-based batch number once the batch is written, so the caller controls the rate.
    """
    [(min_micros, max_micros)] = archive_df.selectExpr(
        "coalesce(unix_micros(min(msg_time)), 0)",
        "coalesce(unix_micros(max(msg_time)), 0)",
    ).collect()

    def get_window_end(batch_number: int):
        return timestamp_micros(
            lit(
                min_micros + (max_micros + 1 - min_micros) * batch_number // instalments
            )
        )

    for batch_number in range(1, instalments + 1):
        msg_time = col("msg_time")
        topic.append(
            archive_df.where(
                (msg_time >= get_window_end(batch_number - 1))
                & (msg_time < get_window_end(batch_number))
            )
        )
        yield batch_number
