"""Publishing rows as keyed messages, and replacing relational tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def kafka_publisher(servers: str, topic: str, options: dict[str, str] | None = None
                    ) -> Callable[[DataFrame, int], None]:
    """A batch publisher of ``(key, value)`` rows to a topic (needs the Kafka connector).

    Delivery is at-least-once: a replayed batch publishes again.
    """
    def publish(messages: DataFrame, batch_id: int) -> None:
        writer = (messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
                  .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic))
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save()
    return publish


def replace_relational_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Drop and recreate a relational table from ``df`` (JDBC overwrite)."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})

