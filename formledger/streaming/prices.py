"""Extend bar indicators and entry signals as bars land; re-sent bars replace stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formledger.operators import bar_store
from formledger.session import ensure_checkpoint_dir


def stream_price_signals(spark: SparkSession, landing: str, store: str, checkpoint: str) -> DataFrame:
    """Merge every landed bar file into the bar store at ``store`` and return its signals.

    Each micro-batch is an upsert plus a per-symbol recomputation, both idempotent,
    so a replayed batch leaves the store unchanged.
    """
    ensure_checkpoint_dir(spark)
    schema = spark.read.parquet(landing).schema
    query = (
        spark.readStream.schema(schema)
        .parquet(landing)
        .writeStream.foreachBatch(lambda df, epoch: bar_store.apply_batch(spark, store, df))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return bar_store.read_signals(spark, store)
