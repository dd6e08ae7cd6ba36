"""Weekly spend totals maintained as spend lines arrive.

A streaming aggregation over the same keys as the batch spend preparation;
its state lives in the checkpoint, so after a restart every line still
counts exactly once per occurrence, repeated lines included. Each trigger
rewrites the complete result table from the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixcredit.config import SPEND_KEYS, SPEND_MEASURES
from mixcredit.functions.columns import sum0
from mixcredit.operators.spend import parsed_spend_lines
from mixcredit.sources.tables import SPENDING, stream_pattern, typed

# Files a trigger takes when a whole table is streamed; each trigger reads the whole
# state and rewrites the result.
TABLE_FILES = 1000


def spend_totals(lines: DataFrame) -> DataFrame:
    return parsed_spend_lines(lines).groupBy(*SPEND_KEYS).agg(*[sum0(c).alias(c) for c in SPEND_MEASURES])


def start(spark: SparkSession, source: str, out: str, max_files_per_trigger: int = 1):
    """Start the stream over the spend files of ``source``, a folder or a pattern."""
    raw_schema = spark.read.parquet(source).schema
    stream = spark.readStream.schema(raw_schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    totals = spend_totals(typed(stream, SPENDING))

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/totals")

    return (totals.writeStream.outputMode("complete").option("checkpointLocation", f"{out}/checkpoint")
            .foreachBatch(publish).trigger(availableNow=True).start())


def run(spark: SparkSession, source: str, out: str, max_files_per_trigger: int = 1) -> DataFrame:
    start(spark, source, out, max_files_per_trigger).awaitTermination()
    return spark.read.parquet(f"{out}/totals")


def stream_spend_totals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the spending lines; weekly spend per market, driver and week at the end."""
    from mixcredit.sources.workdir import new_run_folder

    out = out or new_run_folder(spark, "stream_spend")
    totals = run(spark, stream_pattern(folder, SPENDING), out, TABLE_FILES)
    return totals.select("mkt", "variable_key", "week", "actual_spending_rmb")
