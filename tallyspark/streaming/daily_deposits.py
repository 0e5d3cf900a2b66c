"""Daily deposit totals over the transaction stream with an event-time watermark.

Each UTC day is emitted once, when the watermark (latest event time seen
minus the lateness allowance) passes the day's end; its state is then
dropped, so state stays bounded. A row that arrives after its day was
emitted is dropped; a late row whose day is still open is counted. Rows
without an event time never form a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.operators.extract import maintenance_type, successful_transactions
from tallyspark.rules import DEFAULT_RULES, LedgerRules


def daily_deposit_totals(stream: DataFrame, lateness: str = "2 days",
                         rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Windowed daily deposit counts and totals of a transaction stream."""
    deposits = (successful_transactions(stream, rules)
                .filter(maintenance_type(F.col("metadata"), F.col("tx_type"), rules)
                        == F.lit(rules.deposit_type)))
    return (deposits.withWatermark("created_at", lateness)
            .groupBy(F.window("created_at", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("deposit_count"),
                 F.sum("amount").cast(rules.total_type).alias("ghs_total"),
                 F.sum("usd_amount").cast(rules.total_type).alias("usd_total"))
            .select(F.to_date(F.col("w.start")).alias("day"), "deposit_count", "ghs_total", "usd_total"))


def start_daily_deposits(stream: DataFrame, output_dir: str, checkpoint_dir: str,
                         lateness: str = "2 days", rules: LedgerRules = DEFAULT_RULES,
                         available_now: bool = True) -> StreamingQuery:
    """Append finished days to a Parquet table; the file sink is exactly-once."""
    writer = (daily_deposit_totals(stream, lateness, rules).writeStream
              .outputMode("append").format("parquet")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
