"""Jobs over the posting interface table: checks, export, import results and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import normalise_code, parse_date
from ledgerflow.jobs.common import context, run_folder, tables, typed
from ledgerflow.operators import enrichment as E
from ledgerflow.operators import staging as S
from ledgerflow.plans.reconcile import import_reconcile as reconcile
from ledgerflow.plans.reconcile import update_batch_store
from ledgerflow.plans.transfer import batch_transfer as transfer
from ledgerflow.sinks import RunStore, write_table
from ledgerflow.sources.batch_store import BatchStore


def retry_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting key, the reference of the failed posting to reuse."""
    return S.retry_reference(tables(spark, data_dir).interface_rows)


def eligible_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches holding at least one posting ready for export."""
    return S.eligible_batches(tables(spark, data_dir).interface_rows)


def batch_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, failed rows and rows the importer rejected."""
    return S.batch_error_counts(tables(spark, data_dir).interface_rows)


def batch_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, rows in each status and the net amount."""
    return S.batch_outcome_summary(tables(spark, data_dir).interface_rows)


def pending_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects with postings still waiting for export or import, per source."""
    return S.pending_postings(tables(spark, data_dir).interface_rows)


def cost_pair_balance_check(spark: SparkSession, data_dir: str, source: str = "Warranty Cost") -> DataFrame:
    """Per project and batch of the cost job, whether its postings net to zero."""
    return S.cost_pair_balance_check(tables(spark, data_dir).interface_rows, source)


def parse_booked_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The amount text of each interface row read as a number, with a malformed flag."""
    return S.parse_booked_amounts(tables(spark, data_dir).interface_rows)


def interface_rows_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split interface rows into valid and quarantined; writes both tables."""
    checked = S.interface_rows_validation(tables(spark, data_dir).interface_rows)
    folder = run_folder(spark, "interface_rows_validation")
    written = write_table(checked, folder, "checked_rows")
    write_table(written.where(F.col("valid")).drop("valid", "reason"), folder, "interface_rows")
    write_table(written.where(~F.col("valid")), folder, "quarantine")
    return written.select("orig_transaction_reference", "valid", "reason")


def export_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each eligible posting in export order."""
    return S.export_order(tables(spark, data_dir).interface_rows).select("orig_transaction_reference", "position")


def batch_error_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """One failed row fails its whole eligible batch."""
    return S.batch_error_cascade(tables(spark, data_dir).interface_rows).select(
        "orig_transaction_reference", "status", "status_message"
    )


def outbound_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible postings of batches without a failed row, as outbound rows.

    Writes the whole outbound table, the rows held before and the new ones, and
    returns the new ones.
    """
    rows = tables(spark, data_dir).interface_rows
    folder = run_folder(spark, "outbound_export")
    written = write_table(S.outbound_export(rows), folder, "exported")
    write_table(S.outbound_snapshot(rows).unionByName(written), folder, "outbound")
    return written.select("orig_transaction_reference", "batch_name", "attribute3", "txn_interface_id")


def staging_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported lines READY, lines with an incomplete key ERROR."""
    return S.staging_line_status(tables(spark, data_dir).interface_rows).select(
        "orig_transaction_reference", "status", "status_message"
    )


def staging_batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """READY rows of imported batches after the importer's verdict."""
    t = tables(spark, data_dir)
    return S.staging_batch_status(t.interface_rows, t.run_requests).select(
        "orig_transaction_reference", "status", "transaction_status_code", "status_message"
    )


def outbound_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound rows left after deleting failed or rejected batches."""
    t = tables(spark, data_dir)
    return S.outbound_purge(t.interface_rows, t.run_requests).select(
        "outbound_txn_interface_id", "orig_transaction_reference", "batch_name"
    )


def normalise_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case- and NULL-insensitive phase and status of each import request."""
    requests = tables(spark, data_dir).run_requests.where(F.col("program") == F.lit("TXN_IMPORT"))
    phase = normalise_code("phase")
    status = normalise_code("status")
    return requests.select(
        "request_id", phase.alias("phase_code"), status.alias("status_code"),
        ((phase == F.lit("COMPLETE")) & (status == F.lit("NORMAL"))).alias("clean"),
    )


def rejection_reason_text(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """Readable text of each interface row's rejection code."""
    t = tables(spark, data_dir)
    coded = t.interface_rows.where(F.col("transaction_rejection_code").isNotNull()).select(
        "orig_transaction_reference", "transaction_rejection_code"
    )
    return E.with_rejection_reason(coded, t.lookups, context(**ctx)).select("orig_transaction_reference", "reason")


def backfill_posted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the items the import created for each row of a cleanly imported batch."""
    t = tables(spark, data_dir)
    return S.backfill_posted_ids(t.interface_rows, t.run_requests, t.expenditure_items)


def apply_rejections(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """Rows the importer left behind in batches with a rejection, as errors with their reason."""
    t = tables(spark, data_dir)
    out = S.apply_rejections(t.interface_rows, E.rejection_reasons(t.lookups, context(**ctx)))
    return out.select("orig_transaction_reference", "status", "transaction_status_code",
                      "transaction_rejection_code", "status_message")


def batch_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export eligible rows all or nothing per batch; writes outbound and the new snapshot."""
    folder = run_folder(spark, "batch_transfer")
    result = transfer(tables(spark, data_dir).interface_rows, RunStore(folder))
    write_table(result.interface_rows, folder, "interface_rows")
    write_table(result.outbound, folder, "outbound")
    return write_table(result.results.drop("project_id"), folder, "results")


def import_reconcile(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """Fold import results into the interface rows; writes the snapshot and the purged outbound table."""
    t = tables(spark, data_dir)
    folder = run_folder(spark, "import_reconcile")
    result = reconcile(t.interface_rows, t.run_requests, t.expenditure_items, t.lookups, context(**ctx),
                       store=RunStore(folder))
    write_table(result.outbound, folder, "outbound")
    return write_table(typed(result.results, "orig_transaction_reference bigint, batch_name string, status string, "
                                             "transaction_status_code string, transaction_rejection_code string, "
                                             "status_message string, expenditure_id bigint, "
                                             "expenditure_item_id bigint"), folder, "results")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first day of each posting's accounting period, read from its period label as day-month-year text."""
    text = F.concat(F.lit("01-"), F.col("attribute8"))
    return tables(spark, data_dir).interface_rows.select("orig_transaction_reference", text.alias("date_text"), parse_date(text).alias("parsed"))


def interface_store_update(spark: SparkSession, data_dir: str, folder: str | None = None, **ctx) -> DataFrame:
    """Fold import results into an interface table stored by batch, rewriting only the batches that change.

    ``folder`` keeps the stored table between updates; it is filled from the
    given interface rows first if it holds none.
    """
    t = tables(spark, data_dir)
    store = BatchStore(spark, folder or run_folder(spark, "interface_store"))
    if store.is_empty():
        store.write(t.interface_rows)
    return typed(update_batch_store(store, t.run_requests, t.expenditure_items, t.lookups, context(**ctx)),
                 "transaction_source string, batch_name string, n_rows bigint, n_changed bigint, n_created bigint, "
                 "n_error bigint, rewritten boolean")
