"""Orders that were not paid before they expired, listed while the changes come in.

The stream's clock is the latest capture time of any change.  Spark keeps one
short row per order: its terms and the time of its first payment.  These are
minima, so copies count once and the order of changes does not matter.  Each
batch stores the orders that it touched, by the day they expire on, and then
lists those of them that have expired and the stored ones that expired since the
batch before.  So no batch reads the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.functions.timefmt import local_date, parse_local_time
from martlane.operators import orders as O
from martlane.sources.tables import read_written
from martlane.streaming.pipelines import normalised_changes

UNPAID_COLUMNS = ["order_id", "user_id", "total_amount", "expire_ts", "paid_ts"]
# ``seen`` is the batch that a row's values come from.
_ORDER = "order_id long, user_id long, total_amount decimal(16,2), expire_ts long, paid_ts long, seen long, batch_id long"


def order_progress(raw: DataFrame) -> DataFrame:
    """``order_id, terms, paid_ts, clock`` of every order that changes; the row without an id only moves the clock.

    An order without a readable id or expiry is left out.  If an order was
    created twice, the terms that expire first hold.
    """
    changes = normalised_changes(raw)
    orders = O.prepare_orders(changes).withColumn("expire_ts", parse_local_time("expire_time")).where(
        "order_id is not null and expire_ts is not null").select("order_id", F.struct("expire_ts", "user_id", "total_amount").alias("terms"))
    payments = O.prepare_payments(changes).where("order_id is not null").select("order_id", F.col("payment_ts").alias("paid_ts"))
    clock = raw.select(F.unix_millis("captured_at").alias("clock"))
    rows = orders.unionByName(payments, allowMissingColumns=True).unionByName(clock, allowMissingColumns=True)
    return rows.groupBy("order_id").agg(F.min("terms").alias("terms"), F.min("paid_ts").alias("paid_ts"), F.max("clock").alias("clock"))


def list_expired(batch: DataFrame, batch_id: int, store: str) -> None:
    """Store the orders of one batch of ``order_progress`` and list what has expired by now; repeating it changes nothing."""
    spark = batch.sparkSession
    batch.persist()
    touched = batch.where("terms is not null").select(
        "order_id", "terms.user_id", "terms.total_amount", "terms.expire_ts", "paid_ts", F.lit(batch_id).cast("long").alias("seen"))
    touched.withColumn("due", local_date("expire_ts")).write.mode("overwrite").partitionBy("due").parquet(f"{store}/orders/batch_id={batch_id}")
    batch.agg(F.max("clock").alias("clock")).write.mode("overwrite").parquet(f"{store}/clock/batch_id={batch_id}")
    batch.unpersist()

    clocks = read_written(spark, f"{store}/clock", "clock long, batch_id long")
    before, now = clocks.where(F.col("batch_id") <= batch_id).agg(
        F.max(F.when(F.col("batch_id") < batch_id, F.col("clock"))), F.max("clock")).first()
    orders = read_written(spark, f"{store}/orders", f"{_ORDER}, due date").where(
        (F.col("batch_id") <= batch_id) & (F.col("expire_ts") <= now) & (F.col("due") <= local_date(F.lit(now))))
    fresh = F.col("batch_id") == batch_id
    if before is not None:
        fresh = fresh | ((F.col("expire_ts") > before) & (F.col("due") >= local_date(F.lit(before))))
    orders.where(fresh).drop("batch_id", "due").write.mode("overwrite").parquet(f"{store}/expired/batch_id={batch_id}")


def unpaid_orders(spark: SparkSession, store: str) -> DataFrame:
    """The list as it stands: expired orders without a payment in time, with their first later payment if there is one."""
    values = F.struct("user_id", "total_amount", "expire_ts", "paid_ts")
    latest = read_written(spark, f"{store}/expired", _ORDER).groupBy("order_id").agg(F.max_by(values, "seen").alias("row"))
    return latest.select("order_id", "row.*").where("paid_ts is null or paid_ts > expire_ts").select(*UNPAID_COLUMNS)
