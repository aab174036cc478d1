"""The monthly delivered-order revenue table, maintained while orders and items stream in.

Orders and items arrive as separate file streams, in any relative order: an
item may come before or long after its order, and no row may be dropped for
being late, so no watermark is used. Two streaming queries keep the table:

1. **Pairing.** A stream-stream inner join on ``order_id`` emits every
   (delivered order row, item row) pair exactly once, whichever side arrives
   second; it is salted so that no single order's items pile up in one task.
   A streaming de-duplication on (``order_id``, month) emits each
   order's first delivered row per month. Both branches append to one Parquet
   file sink. Without a cutoff the join keeps every row of both sides in its
   state (on a cluster the RocksDB state store keeps it off the heap).
2. **Rollup.** A streaming aggregate over that sink sums orders, pairs, cents
   and priced pairs per month, and each micro-batch rewrites the small monthly
   table from the complete per-month result.

Everything runs in the JVM; no Python runs per row or per order. Offsets,
state and output commit together through the checkpoints and the file sink's
log, so a stop and restart neither loses nor counts a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.parsing import money, timestamp
from vitrine.functions.rounding import div_half_up
from vitrine.streaming.file_ingest import ANY_AGE, extract_stream

# Buckets an order's items are spread over in the stream join (each order row is held this many times).
SALT_BUCKETS = 4

PAIR_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("is_order", T.LongType()),
    T.StructField("is_pair", T.LongType()), T.StructField("cents", T.LongType()),
    T.StructField("priced", T.LongType()),
])


def order_events(orders: DataFrame) -> DataFrame:
    """Delivered order rows with a purchase time, as (order_id, month)."""
    ts = timestamp("order_purchase_timestamp")
    return orders.where(F.col("order_status") == "delivered").select(
        "order_id", F.trunc(F.to_date(ts), "month").alias("month")).where(F.col("month").isNotNull())


def item_events(items: DataFrame, salt_buckets: int = 1) -> DataFrame:
    """Item rows as (order_id, price in cents, 1 if priced, salt bucket from a hash of the row)."""
    cents = (money("price") * 100).cast("long")
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in items.columns if not c.startswith("_")]), F.lit(salt_buckets))
    return items.select("order_id", cents.alias("cents"),
                        F.when(cents.isNotNull(), 1).otherwise(0).cast("long").alias("priced"),
                        salt.cast("int").alias("_salt"))


def monthly_pairs(orders: DataFrame, items: DataFrame, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Pairs of delivered order rows with their items, plus one marker row per (order, month).

    The join is salted: every order row is copied into ``salt_buckets`` buckets
    and every item row goes to one bucket picked by a hash of its values, so an
    order with a huge number of items is spread over that many tasks while each
    (order row, item row) pair still meets exactly once.
    """
    o, i = order_events(orders), item_events(items, salt_buckets)
    o_salted = o.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    pairs = o_salted.join(i, ["order_id", "_salt"], "inner").select(
        "month", F.lit(0).cast("long").alias("is_order"), F.lit(1).cast("long").alias("is_pair"),
        F.coalesce(F.col("cents"), F.lit(0)).cast("long").alias("cents"), "priced")
    firsts = o.dropDuplicates(["order_id", "month"]).select(
        "month", F.lit(1).cast("long").alias("is_order"), F.lit(0).cast("long").alias("is_pair"),
        F.lit(0).cast("long").alias("cents"), F.lit(0).cast("long").alias("priced"))
    return pairs.unionByName(firsts)


def monthly_rollup(pairs: DataFrame) -> DataFrame:
    """The monthly table from pair and marker rows: orders, items, revenue and mean price."""
    g = pairs.groupBy("month").agg(F.sum("is_order").alias("total_orders"), F.sum("is_pair").alias("total_items"),
                                   F.sum("cents").alias("_cents"), F.sum("priced").alias("_priced"))
    return g.where(F.col("total_orders") > 0).select(
        "month", F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("total_items").cast("bigint").alias("total_items"),
        F.when(F.col("_priced") > 0, F.col("_cents") / F.lit(100.0)).alias("total_revenue"),
        div_half_up(F.col("_cents"), F.col("_priced") * 100).alias("avg_price"),
    )


def start_pairing(spark: SparkSession, orders_folder: str, items_folder: str, pairs_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start pairing the order and item extract streams into the file sink at ``pairs_path``."""
    orders = extract_stream(spark, "orders", orders_folder, max_files_per_trigger)
    items = extract_stream(spark, "order_items", items_folder, max_files_per_trigger)
    writer = (monthly_pairs(orders, items).writeStream.format("parquet").option("path", pairs_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def start_rollup(spark: SparkSession, pairs_path: str, monthly_path: str, checkpoint: str,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start keeping the monthly table at ``monthly_path`` up to date with the pairs sink.

    Each micro-batch carries the complete per-month result (one row per month)
    and replaces the table with it, so replaying a batch writes the same table.
    """
    rollup = monthly_rollup(spark.readStream.schema(PAIR_SCHEMA).options(**ANY_AGE).parquet(pairs_path))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(monthly_path)

    writer = (rollup.writeStream.outputMode("complete").foreachBatch(replace)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def monthly_revenue_table(spark: SparkSession, monthly_path: str) -> DataFrame:
    """The monthly table as last written by the rollup, ordered by month."""
    return spark.read.parquet(monthly_path).orderBy("month")


def refresh_monthly_revenue(spark: SparkSession, orders_folder: str, items_folder: str, state_root: str,
                            max_files_per_trigger: int | None = None, max_batches: int | None = None) -> str:
    """One run over what has arrived: pair it (or stop after ``max_batches``), then update the monthly table.

    ``state_root`` holds the pairs sink, the monthly table and both checkpoints;
    call again on the same root to continue. Returns the monthly table's path.
    """
    from vitrine.streaming.file_ingest import run_until

    pairs, monthly = f"{state_root}/pairs", f"{state_root}/monthly"
    run_until(start_pairing(spark, orders_folder, items_folder, pairs, f"{state_root}/checkpoints/pairing",
                            max_files_per_trigger), max_batches)
    run_until(start_rollup(spark, pairs, monthly, f"{state_root}/checkpoints/rollup"))
    return monthly
