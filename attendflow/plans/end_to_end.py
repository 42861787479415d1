"""From raw deliveries to a ranked set of models, every step through storage.

1. land every delivery as CSV batch files;
2. ingest the landed batches delivery by delivery (change detection against
   the previous delivery's committed state);
3. append the ingested rows to the earlier history, after its last run;
4. train the three models on the combined history and store their scores;
5. evaluate the stored scores, rank the models and store the per-model
   table and the best/worst-model report.

Each step reads the previous step's output from storage, and an exception in
any step stops the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendflow.plans import evaluation, ingest, training
from attendflow.schema import HISTORY_COLUMNS, Preset, APPOINTMENTS
from attendflow.sources import landing


def run(
    spark: SparkSession,
    appointments: DataFrame,
    deliveries: DataFrame,
    earlier_history: DataFrame,
    work_dir: str,
    preset: Preset = APPOINTMENTS,
) -> DataFrame:
    """Run every step under ``work_dir`` and return the model evaluation."""
    landed = f"{work_dir}/landing"
    store = f"{work_dir}/ingest"
    combined_path = f"{work_dir}/history"
    models_dir = f"{work_dir}/models"

    landing.land_batches(appointments, landed, preset.batch_size)
    lines = landing.csv_scan(spark, landed)
    for run_id, delivery_id in enumerate(ingest.delivery_order(deliveries), start=1):
        one = lines.where(F.col("delivery_id") == F.lit(delivery_id))
        ingest.ingest_delivery(spark, one, store, run_id, preset, batched=True)

    last_run = earlier_history.agg(F.max("run_id")).collect()[0][0] or 0
    new_rows = ingest.read_history(spark, store)
    combined = earlier_history.select(*HISTORY_COLUMNS)
    if new_rows is not None:
        shifted = new_rows.withColumn("run_id", (F.col("run_id") + F.lit(last_run)).cast("int"))
        combined = combined.unionByName(shifted.select(*HISTORY_COLUMNS))
    combined.write.mode("errorifexists").partitionBy("run_id").parquet(combined_path)

    training.train_all(spark, spark.read.parquet(combined_path), models_dir, preset)
    held_out = training.read_predictions(spark, models_dir)
    return evaluation.evaluate_and_report(spark, held_out, f"{work_dir}/evaluation")
