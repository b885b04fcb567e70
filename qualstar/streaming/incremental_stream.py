"""The incremental load driven by Structured Streaming.

Order batches arrive as files in a landing folder; every micro-batch is
handed to ``foreachBatch`` and each source batch it holds is loaded exactly
as :func:`qualstar.plans.incremental.load_batch` loads it, in batch-name
order, against the warehouse left by the batches before. The fact table is
the state: deduplication against it never forgets an order, unlike a
watermark, and nothing is kept in streaming state stores. The stream's
checkpoint records which files were consumed; the run log records which
batches were committed and a digest of their rows, so a micro-batch replayed
after a crash skips the batches it had already committed, while other rows
for a committed batch stop the stream with an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from qualstar.plans.incremental import (
    committed_digests,
    load_batches,
    open_warehouse,
    seed_customers,
    seed_products,
)
from qualstar.sources.warehouse import Warehouse


def order_stream(spark: SparkSession, landing: str, schema: StructType) -> DataFrame:
    """Order rows arriving as Parquet files in sub-folders of ``landing``."""
    return spark.readStream.schema(schema).parquet(f"{landing.rstrip('/')}/*")


def _handler(wh: Warehouse):
    def handle(micro: DataFrame, epoch_id: int) -> None:
        # The sum of the rows' hashes does not depend on their order.
        hashes = F.sum(F.xxhash64(*micro.columns).cast("decimal(38,0)"))
        digest = F.concat_ws("-", F.count(F.lit(1)), hashes).alias("digest")
        arrived = {r["batch_name"]: r["digest"] for r in micro.groupBy("batch_name").agg(digest).collect()}
        done = committed_digests(wh)
        late = sorted(b for b in arrived if b in done and arrived[b] not in done[b])
        if late:
            raise ValueError(f"new rows arrived for batches already committed: {', '.join(late)}")
        load_batches(wh, micro, sorted(b for b in arrived if b not in done), digests=arrived)

    return handle


def stream_load(
    spark: SparkSession,
    root: str,
    stream: DataFrame,
    checkpoint: str,
    customer_master: DataFrame,
    product_master: DataFrame,
) -> Warehouse:
    """Process everything available on ``stream`` (trigger ``availableNow``)
    and stop; call again when more batches have landed. The dimensions are
    seeded when empty."""
    wh = open_warehouse(spark, root)
    seed_customers(wh, customer_master)
    seed_products(wh, product_master)
    query = (
        stream.writeStream.foreachBatch(_handler(wh))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return wh
