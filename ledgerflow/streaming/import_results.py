"""Exported batches followed while their import results arrive.

Interface rows and import requests come as two streams, in any order and at any
distance, so neither waits for the other in streaming state: both are kept as
they arrived, by batch, and each micro-batch works out anew only the batches it
brings something for. What a batch's rows become depends on all that has
arrived for it and not on the order. So a late result is applied like any
other, and a micro-batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.jobs.common import context, run_folder, tables, typed
from ledgerflow.operators.staging import BATCH_KEY, READY, status_is
from ledgerflow.plans.reconcile import import_reconcile
from ledgerflow.sinks import RunStore, write_table
from ledgerflow.sources.batch_store import BatchStore, batch_digest
from ledgerflow.streaming.inputs import table_stream

TIME_LIMIT = 900  # seconds after which a batch without a result is overdue
WITH_RESULT = ("FAILED", "REJECTED", "IMPORTED")


def batch_states(rows: DataFrame, run_requests: DataFrame, ctx: RunContext, time_limit: int = TIME_LIMIT) -> DataFrame:
    """Each batch with READY rows, its latest import request and how far the import has come at the run time.

    FAILED: never submitted, or ended with another status than NORMAL. OVERDUE
    and WAITING: no result yet, for more than ``time_limit`` seconds or not.
    REJECTED: imported, but for some rows. IMPORTED: all went well.
    """
    batches = rows.groupBy(*BATCH_KEY).agg(
        F.count_if(status_is(READY)).alias("n_ready"),
        F.max(F.when(status_is(READY), F.col("creation_date"))).alias("_staged_at"),
        F.count_if(F.col("outbound_status_code") == "R").alias("_rejected"),
    ).where("n_ready > 0")
    latest = run_requests.where(F.col("program") == "TXN_IMPORT").groupBy(
        F.col("argument1").alias("transaction_source"), F.col("argument2").alias("batch_name"),
    ).agg(F.max(F.struct("request_id", "concurrent_request_id", "phase", "status", "requested_at")).alias("_request"))
    request = F.col("_request")
    since = F.when(request.isNull(), F.col("_staged_at")).otherwise(request["requested_at"])
    submitted = F.coalesce(request["concurrent_request_id"] >= 1, F.lit(False))
    complete = F.coalesce(F.upper(request["phase"]) == "COMPLETE", F.lit(False))
    normal = F.coalesce(F.upper(request["status"]) == "NORMAL", F.lit(False))
    overdue = ctx.as_of_col() > since + F.make_dt_interval(secs=F.lit(time_limit))
    state = (
        F.when(request.isNotNull() & ~submitted, "FAILED")
        .when(~complete, F.when(overdue, "OVERDUE").otherwise("WAITING"))
        .when(~normal, "FAILED").when(F.col("_rejected") > 0, "REJECTED").otherwise("IMPORTED")
    )
    return batches.join(latest, BATCH_KEY, "left").select(
        *BATCH_KEY, "n_ready", request["request_id"].alias("request_id"), since.alias("waiting_since"), state.alias("state"))


class ImportFollower:
    """Follows imports in ``folder``: what has arrived, the interface table with all results applied, and the stream's progress."""

    def __init__(self, spark: SparkSession, folder: str, ctx: RunContext):
        self.spark, self.ctx = spark, ctx
        self.folder = folder.rstrip("/")
        self.store = BatchStore(spark, f"{self.folder}/interface")

    def arrived(self, batches: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """Interface rows and import requests as they arrived, of all or of the given batches, each once."""
        log = self.spark.read.parquet(f"{self.folder}/arrived")
        if batches is not None:
            log = log.join(batches, "batch", "left_semi")
        return (log.where("row is not null").select("row.*").dropDuplicates(["orig_transaction_reference"]),
                log.where("request is not null").select("request.*").dropDuplicates(["request_id"]))

    def run(self, rows: DataFrame, run_requests: DataFrame, items: DataFrame, lookups: DataFrame) -> None:
        """Take in all that the two streams hold by now; a later run goes on from there."""

        def take_in(events: DataFrame, batch_id: int) -> None:
            run = RunStore(run_folder(self.spark, "import_results"))
            events = events.withColumn("batch", batch_digest())
            events.drop(*BATCH_KEY).write.mode("append").partitionBy("batch").parquet(f"{self.folder}/arrived")
            changed = run.keep(events.select("batch").distinct(), "changed_batches")
            batch_rows, requests = (run.keep(found, name) for found, name in zip(self.arrived(changed), ("changed_rows", "requests")))
            with_result = batch_states(batch_rows, requests, self.ctx).where(F.col("state").isin(*WITH_RESULT))
            results = requests.join(with_result, "request_id", "left_semi")
            applied = import_reconcile(batch_rows, results, items, lookups, self.ctx, store=run, posted_is_created=True).interface_rows
            if not applied.isEmpty():
                self.store.write(applied)

        requests = run_requests.where("program = 'TXN_IMPORT' and argument1 is not null and argument2 is not null")
        events = rows.select(*BATCH_KEY, F.struct("*").alias("row")).unionByName(requests.select(
            F.col("argument1").alias("transaction_source"), F.col("argument2").alias("batch_name"), F.struct("*").alias("request"),
        ), allowMissingColumns=True)
        events.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{self.folder}/progress").trigger(
            availableNow=True).start().awaitTermination()


def import_result_stream(spark: SparkSession, data_dir: str, folder: str | None = None,
                         max_files_per_trigger: int | None = None, **ctx) -> DataFrame:
    """Apply import results to the interface table as they stream in, and list how far each exported batch is.

    ``folder`` keeps the table and the stream's progress between runs: the next
    run takes in only what is new. ``ImportFollower.store`` reads the table.
    """
    t, settings = tables(spark, data_dir), context(**ctx)
    follower = ImportFollower(spark, folder or run_folder(spark, "import_result_stream"), settings)
    follower.run(*(table_stream(spark, data_dir, name, max_files_per_trigger) for name in ("interface_rows", "run_requests")),
                 t.expenditure_items, t.lookups)
    states = typed(batch_states(*follower.arrived(), settings),
                   "transaction_source string, batch_name string, n_ready bigint, request_id bigint, waiting_since timestamp_ntz, state string")
    return write_table(states, run_folder(spark, "import_states"), "states")
