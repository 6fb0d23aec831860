"""The posting interface table: keys, states and the set-based updates on it.

The interface table is a snapshot. Every update is a function from the old
snapshot (plus inputs) to a new one: a join and ``when`` columns, never a row
at a time. Status values are compared exactly, as stored; 'Created' is not
'CREATED'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.functions.columns import MONEY, amount_malformed, blank_as_null, parse_amount, zero_money
from ledgerflow.functions.numbering import assign_positions
from ledgerflow.sources.schemas import INTERFACE_ROWS, ddl_fields

CREATED = "CREATED"
ERROR = "ERROR"
ELIGIBLE = "ELIGIBLE"
READY = "READY"
STATUSES = (CREATED, ERROR, ELIGIBLE, READY)

POSTING_KEY = ["org_id", "project_id", "task_id", "expenditure_type", "transaction_source"]
BATCH_KEY = ["transaction_source", "batch_name"]
LINE_KEY = POSTING_KEY + ["batch_name", "orig_transaction_reference"]
EXPORT_ORDER = ["transaction_source", "batch_name", "project_id", "task_id", "orig_transaction_reference"]

# Columns a retried posting takes from its new values; all others, the
# creation audit and organisation name among them, stay as first written.
RETRY_COLUMNS = [
    "batch_name", "expenditure_ending_date", "expenditure_item_date", "quantity", "raw_cost",
    "burdened_cost", "transaction_status_code", "transaction_rejection_code",
    "unmatched_negative_txn_flag", "attribute1", "attribute2", "attribute3", "attribute4",
    "attribute5", "attribute6", "attribute7", "attribute8", "attribute9", "attribute10",
    "denom_raw_cost", "status", "status_message",
]

INTERFACE_COLUMNS = [name for name, _ in ddl_fields(INTERFACE_ROWS)]
OUTBOUND_STATE = ["outbound_txn_interface_id", "outbound_status_code", "outbound_rejection_code"]
# The outbound table: interface columns without status, message and outbound
# state, plus its own id.
OUTBOUND_COLUMNS = [c for c in INTERFACE_COLUMNS if c not in ("status", "status_message", *OUTBOUND_STATE)] + [
    "txn_interface_id"
]

SIBLING_FAILED = "Batch sibling failed"
INCOMPLETE_KEY = "Incomplete line key"
IMPORT_FAILED = "Import failed"


def status_is(value: str) -> Column:
    return F.col("status") == F.lit(value)


def interface_layout(df: DataFrame) -> DataFrame:
    """Columns of ``df`` in interface-table order, missing ones as typed NULLs."""
    types = dict(ddl_fields(INTERFACE_ROWS))
    present = set(df.columns)
    return df.select(*[
        F.col(c) if c in present else F.lit(None).cast(types[c]).alias(c) for c in INTERFACE_COLUMNS
    ])


# ------------------------------------------------------------------ measures


def retry_reference(rows: DataFrame) -> DataFrame:
    """Per posting key with an ERROR row, the highest reference among those rows."""
    return rows.where(status_is(ERROR)).groupBy(*POSTING_KEY).agg(
        F.max("orig_transaction_reference").alias("orig_transaction_reference")
    )


def eligible_batches(rows: DataFrame) -> DataFrame:
    """Batches holding an ELIGIBLE row, with the number of such rows."""
    return rows.where(status_is(ELIGIBLE)).groupBy(*BATCH_KEY).agg(F.count(F.lit(1)).alias("n_rows"))


def batch_error_counts(rows: DataFrame) -> DataFrame:
    """Per batch, ERROR rows and rows the importer rejected (outbound code R)."""
    return rows.groupBy(*BATCH_KEY).agg(
        F.count_if(status_is(ERROR)).alias("n_error"),
        F.count_if(F.col("outbound_status_code") == F.lit("R")).alias("n_rejected"),
    )


def batch_outcome_summary(rows: DataFrame) -> DataFrame:
    """Per batch, rows in each status, rejected rows and the net amount."""
    known = F.col("status").isin(*STATUSES)
    return rows.groupBy(*BATCH_KEY).agg(
        F.count_if(status_is(CREATED)).alias("n_created"),
        F.count_if(status_is(ERROR)).alias("n_error"),
        F.count_if(status_is(ELIGIBLE)).alias("n_eligible"),
        F.count_if(status_is(READY)).alias("n_ready"),
        F.count_if(~F.coalesce(known, F.lit(False))).alias("n_other"),
        F.count_if(F.col("outbound_status_code") == F.lit("R")).alias("n_rejected"),
        F.sum("raw_cost").cast(MONEY).alias("amount"),
    )


def pending_postings(rows: DataFrame) -> DataFrame:
    """Per (project, source), rows still waiting for export (ELIGIBLE) or import (READY)."""
    pending = rows.where(F.col("status").isin(ELIGIBLE, READY))
    return pending.groupBy("project_id", "transaction_source").agg(
        F.count_if(status_is(ELIGIBLE)).alias("n_eligible"),
        F.count_if(status_is(READY)).alias("n_ready"),
        F.coalesce(F.sum("raw_cost"), zero_money()).cast(MONEY).alias("amount"),
    )


def cost_pair_balance_check(rows: DataFrame, source: str = "Warranty Cost") -> DataFrame:
    """Per project and batch of the cost job, the net of its postings; balanced when 0."""
    cost = rows.where(F.col("transaction_source") == F.lit(source))
    summed = cost.groupBy("project_id", "batch_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("raw_cost").cast(MONEY).alias("net")
    )
    return summed.withColumn("balanced", F.col("net") == F.lit(0))


def parse_booked_amounts(rows: DataFrame) -> DataFrame:
    """The amount text of each row as cents-rounded decimal, with a malformed flag."""
    return rows.select(
        "orig_transaction_reference",
        parse_amount("attribute10").alias("amount"),
        amount_malformed("attribute10").alias("malformed"),
    )


def validation_reason(rows: DataFrame) -> Column:
    """Why a row cannot feed the posting jobs, first rule that applies; NULL when valid."""
    key_parts = []
    for c in LINE_KEY:
        dtype = dict(rows.dtypes)[c]
        key_parts.append(blank_as_null(c).isNull() if dtype == "string" else F.col(c).isNull())
    null_key = key_parts[0]
    for part in key_parts[1:]:
        null_key = null_key | part
    amount = blank_as_null("attribute10")
    bad_amount = amount.isNull() | ~amount.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return (
        F.when(null_key, F.lit("NULL_KEY"))
        .when(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)), F.lit("BAD_STATUS"))
        .when(bad_amount, F.lit("BAD_AMOUNT"))
    )


def interface_rows_validation(rows: DataFrame) -> DataFrame:
    """Every interface row with ``valid`` and ``reason``."""
    reason = validation_reason(rows)
    return rows.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


# ------------------------------------------------------------------ numbering


def high_water_mark(rows: DataFrame, *columns: str) -> Column:
    """Scalar subquery: the highest value of ``columns`` over ``rows`` (0 if none)."""
    top = rows.agg(F.greatest(*[F.coalesce(F.max(c), F.lit(0)) for c in columns], F.lit(0)).cast("long"))
    return top.scalar()


def export_order(rows: DataFrame) -> DataFrame:
    """1-based position of each ELIGIBLE row in export order, NULLs first."""
    return assign_positions(rows.where(status_is(ELIGIBLE)), EXPORT_ORDER)


def assign_references(new_rows: DataFrame, rows: DataFrame, order: list[str] = EXPORT_ORDER) -> DataFrame:
    """Number ``new_rows`` above the highest reference of ``rows``, in ``order``.

    Adds ``position`` (1-based) and ``new_reference`` = high-water mark + position.
    """
    positioned = assign_positions(new_rows, order)
    return positioned.withColumn(
        "new_reference", high_water_mark(rows, "orig_transaction_reference") + F.col("position")
    )


# ------------------------------------------------------------------ writes


def staging_insert(rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The snapshot with ``new_rows`` appended; old rows unchanged."""
    return rows.unionByName(interface_layout(new_rows))


def staging_retry_update(rows: DataFrame, retries: DataFrame, ctx: RunContext) -> DataFrame:
    """Overwrite each ERROR row matched by a retry on posting key and reference.

    The row takes the retry's values of ``RETRY_COLUMNS`` (a NULL overwrites),
    becomes ELIGIBLE with code P and no message, and records the updating
    user and time. Creation audit, organisation name and comment are kept.
    """
    key = POSTING_KEY + ["orig_transaction_reference"]
    incoming = retries.select(*key, *[F.col(c).alias(f"_new_{c}") for c in RETRY_COLUMNS if c not in ("status", "status_message", "transaction_status_code")]).withColumn("_retry", F.lit(True))
    joined = rows.join(incoming, key, "left")
    hit = F.coalesce(F.col("_retry"), F.lit(False)) & status_is(ERROR)
    updates = {c: F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in RETRY_COLUMNS
               if c not in ("status", "status_message", "transaction_status_code")}
    updates["status"] = F.when(hit, F.lit(ELIGIBLE)).otherwise(F.col("status"))
    updates["status_message"] = F.when(hit, F.lit(None).cast("string")).otherwise(F.col("status_message"))
    updates["transaction_status_code"] = F.when(hit, F.lit("P")).otherwise(F.col("transaction_status_code"))
    updates["last_updated_by"] = F.when(hit, F.lit(ctx.user_id).cast("long")).otherwise(F.col("last_updated_by"))
    updates["last_update_date"] = F.when(hit, ctx.as_of_col()).otherwise(F.col("last_update_date"))
    return interface_layout(joined.withColumns(updates))


def staging_upsert(rows: DataFrame, staged: DataFrame, ctx: RunContext, store=None) -> tuple[DataFrame, DataFrame]:
    """Stage posting rows: retry the failed row of the same posting key, else insert.

    ``staged`` holds interface-layout rows without references. Returns the
    new snapshot and one row per staged row with ``action`` (UPDATE or
    INSERT), ``is_retry`` and its ``orig_transaction_reference``. ``store``,
    when given, keeps the staged rows (``retried_rows``, ``inserted_rows``); the
    snapshot is then a scan of ``rows`` joined to these few, cheap enough to be
    read several times without being written.
    """
    retry = retry_reference(rows).withColumnRenamed("orig_transaction_reference", "_retry_ref")
    keyed = staged.drop("orig_transaction_reference").join(retry, POSTING_KEY, "left")
    updates = keyed.where(F.col("_retry_ref").isNotNull()).withColumnRenamed("_retry_ref", "orig_transaction_reference")
    inserts = assign_references(
        keyed.where(F.col("_retry_ref").isNull()).drop("_retry_ref"), rows,
        ["transaction_source", "batch_name", "project_id", "task_id", "expenditure_type"],
    ).withColumn("orig_transaction_reference", F.col("new_reference")).drop("position", "new_reference")
    if store:
        updates, inserts = store.keep(updates, "retried_rows"), store.keep(inserts, "inserted_rows")
    snapshot = staging_insert(staging_retry_update(rows, updates, ctx), inserts)
    actions = updates.select(
        "project_id", "task_id", "expenditure_type", "transaction_source",
        F.lit("UPDATE").alias("action"), F.lit(True).alias("is_retry"), "orig_transaction_reference", "raw_cost",
    ).unionByName(inserts.select(
        "project_id", "task_id", "expenditure_type", "transaction_source",
        F.lit("INSERT").alias("action"), F.lit(False).alias("is_retry"), "orig_transaction_reference", "raw_cost",
    ))
    return snapshot, actions


# ------------------------------------------------------------------ export


def line_key_complete(rows: DataFrame) -> Column:
    cond = F.lit(True)
    for c in LINE_KEY:
        cond = cond & F.col(c).isNotNull()
    return cond


def failed_batches(rows: DataFrame) -> DataFrame:
    """Batches (among those with an ELIGIBLE row) that hold an ERROR row."""
    per_batch = rows.groupBy(*BATCH_KEY).agg(
        F.max(status_is(ELIGIBLE)).alias("_has_eligible"), F.max(status_is(ERROR)).alias("_has_error")
    )
    return per_batch.where(F.col("_has_eligible") & F.col("_has_error")).select(*BATCH_KEY)


def batch_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the batch key, treating NULL parts as equal (a batch is a group, NULLs included)."""
    r = right.select(*[F.col(c).alias(f"_b_{c}") for c in BATCH_KEY], *[c for c in right.columns if c not in BATCH_KEY])
    cond = None
    for c in BATCH_KEY:
        part = left[c].eqNullSafe(r[f"_b_{c}"])
        cond = part if cond is None else cond & part
    return left.join(r, cond, how).drop(*[f"_b_{c}" for c in BATCH_KEY])


def batch_error_cascade(rows: DataFrame) -> DataFrame:
    """Rows of eligible batches with status ELIGIBLE or ERROR, after one ERROR fails the batch.

    Existing messages are kept; other failed rows get 'Batch sibling failed'.
    The per-batch verdict is a grouped aggregate joined back, not a window, so
    a run's single large batch is pre-aggregated in every task instead of
    being gathered into one.
    """
    per_batch = rows.groupBy(*BATCH_KEY).agg(
        F.max(status_is(ELIGIBLE)).alias("_has_eligible"), F.max(status_is(ERROR)).alias("_has_error")
    ).where(F.col("_has_eligible")).drop("_has_eligible")
    scoped = batch_join(rows.where(F.col("status").isin(ELIGIBLE, ERROR)), per_batch, "inner")
    failed = F.col("_has_error")
    return scoped.withColumns({
        "status": F.when(failed, F.lit(ERROR)).otherwise(F.col("status")),
        "status_message": F.when(failed, F.coalesce(F.col("status_message"), F.lit(SIBLING_FAILED)))
        .otherwise(F.col("status_message")),
    }).drop("_has_error")


def outbound_rows(exported: DataFrame) -> DataFrame:
    """Outbound layout of exported rows: attributes 3-7 blanked, own id added."""
    blank = {f"attribute{i}": F.lit(None).cast("string") for i in range(3, 8)}
    return exported.withColumns(blank).select(*OUTBOUND_COLUMNS)


def outbound_snapshot(rows: DataFrame) -> DataFrame:
    """The outbound table an interface snapshot implies: each row holding an outbound id, in outbound layout.

    Rows exported earlier and not yet consumed or purged keep their outbound
    id, so the table is whole after every step without a separate copy.
    """
    held = rows.where(F.col("outbound_txn_interface_id").isNotNull())
    return outbound_rows(held.withColumn("txn_interface_id", F.col("outbound_txn_interface_id")))


def outbound_export(rows: DataFrame) -> DataFrame:
    """ELIGIBLE rows of batches without an ERROR row, as outbound rows with new ids.

    Ids are unique and increase in export order, above every id already used.
    """
    eligible = rows.where(status_is(ELIGIBLE)).join(failed_batches(rows), BATCH_KEY, "left_anti")
    numbered = assign_positions(eligible, EXPORT_ORDER).withColumn(
        "txn_interface_id",
        high_water_mark(rows, "outbound_txn_interface_id", "interface_id") + F.col("position"),
    )
    return outbound_rows(numbered.drop("position"))


def staging_line_status(rows: DataFrame) -> DataFrame:
    """ELIGIBLE rows after the copy: READY with the outbound id, or ERROR for an incomplete key."""
    eligible = rows.where(status_is(ELIGIBLE))
    numbered = assign_positions(eligible, EXPORT_ORDER)
    copied = line_key_complete(numbered)
    start = high_water_mark(rows, "outbound_txn_interface_id", "interface_id")
    return numbered.withColumns({
        "status": F.when(copied, F.lit(READY)).otherwise(F.lit(ERROR)),
        "status_message": F.when(copied, F.col("status_message")).otherwise(F.lit(INCOMPLETE_KEY)),
        "interface_id": F.when(copied, start + F.col("position")).otherwise(F.col("interface_id")),
    }).drop("position")


# ------------------------------------------------------------------ import results


def import_verdicts(run_requests: DataFrame) -> DataFrame:
    """The latest importer result per batch, with the normalised codes and a clean flag."""
    imports = run_requests.where(F.col("program") == F.lit("TXN_IMPORT")).select(
        "request_id", F.col("argument1").alias("transaction_source"), F.col("argument2").alias("batch_name"),
        "concurrent_request_id", "phase", "status",
    )
    latest = imports.groupBy(*BATCH_KEY).agg(F.max("request_id").alias("request_id"))
    chosen = imports.join(latest, BATCH_KEY + ["request_id"], "left_semi")
    phase = F.upper(F.coalesce(F.col("phase"), F.lit("X")))
    status = F.upper(F.coalesce(F.col("status"), F.lit("X")))
    submitted = F.coalesce(F.col("concurrent_request_id") > 0, F.lit(False))
    return chosen.select(
        *BATCH_KEY, "request_id",
        (submitted & (phase == F.lit("COMPLETE")) & (status == F.lit("NORMAL"))).alias("import_ok"),
    )


def batch_rejections(rows: DataFrame) -> DataFrame:
    """Batches holding a row the importer rejected (outbound code R)."""
    return rows.where(F.col("outbound_status_code") == F.lit("R")).select(*BATCH_KEY).distinct()


def posted_items(items: DataFrame, wanted: DataFrame) -> DataFrame:
    """The posted item per (source, batch, reference text) among the ``wanted`` keys.

    Items are first semi-joined to the few wanted keys, so the large item table
    is filtered map-side; repeated item rows cannot change a maximum.
    """
    keyed = items.select(
        "transaction_source", F.col("attribute9").alias("batch_name"),
        F.col("orig_transaction_reference").alias("_ref_text"), "expenditure_item_id", "expenditure_id",
    )
    narrowed = keyed.join(wanted.select("transaction_source", "batch_name", "_ref_text").distinct(),
                          ["transaction_source", "batch_name", "_ref_text"], "left_semi")
    return narrowed.groupBy("transaction_source", "batch_name", "_ref_text").agg(
        F.max("expenditure_item_id").alias("_item_id"),
        F.max_by("expenditure_id", "expenditure_item_id").alias("_expenditure_id"),
    )


def reconcile_ready_rows(rows: DataFrame, run_requests: DataFrame, items: DataFrame,
                         rejection_text: DataFrame, posted_is_created: bool = False) -> DataFrame:
    """READY rows of imported batches with their reconciled state.

    ``rejection_text`` maps ``transaction_rejection_code`` to ``reason``.
    Failed import: ERROR 'Import failed'. Clean import: CREATED, code S, ids
    of the posted item. Import with rejections: rows still in the outbound
    table take its status and rejection; rows the importer consumed are
    CREATED when their item exists, else ERROR. With ``posted_is_created`` that
    last rule also holds for a failed import, which may have posted some rows
    before it failed: as errors they would be posted a second time.
    """
    verdicts = import_verdicts(run_requests)
    ready = rows.where(status_is(READY)).join(verdicts.drop("request_id"), BATCH_KEY)
    rejected = batch_rejections(rows).withColumn("_rejected", F.lit(True))
    ready = ready.join(rejected, BATCH_KEY, "left").withColumn(
        "_rejected", F.coalesce(F.col("_rejected"), F.lit(False))
    ).withColumn("_ref_text", F.col("orig_transaction_reference").cast("string"))
    posted = posted_items(items, ready)
    joined = ready.join(posted, ["transaction_source", "batch_name", "_ref_text"], "left")
    reasons = rejection_text.select(
        F.col("transaction_rejection_code").alias("outbound_rejection_code"), F.col("reason").alias("_reason")
    )
    joined = joined.join(reasons, "outbound_rejection_code", "left")

    clean = F.col("import_ok") & ~F.col("_rejected")
    in_outbound = F.col("outbound_txn_interface_id").isNotNull()
    kept = ~in_outbound & F.col("_item_id").isNotNull() & F.lit(posted_is_created)
    failed = ~F.col("import_ok") & ~kept
    left_behind = F.col("import_ok") & F.col("_rejected") & in_outbound
    consumed = F.col("import_ok") & F.col("_rejected") & ~in_outbound
    has_item = F.col("_item_id").isNotNull()
    created = clean | (consumed & has_item) | kept
    return joined.withColumns({
        "status": F.when(failed, F.lit(ERROR)).when(created, F.lit(CREATED)).otherwise(F.lit(ERROR)),
        "transaction_status_code": F.when(created, F.lit("S"))
        .when(left_behind, F.col("outbound_status_code")).otherwise(F.col("transaction_status_code")),
        "transaction_rejection_code": F.when(left_behind, F.col("outbound_rejection_code"))
        .when(created, F.lit(None).cast("string")).otherwise(F.col("transaction_rejection_code")),
        "status_message": F.when(failed, F.lit(IMPORT_FAILED)).when(created, F.lit(None).cast("string"))
        .when(left_behind, F.col("_reason")).otherwise(F.lit("Not posted by the import")),
        "expenditure_id": F.when(created, F.col("_expenditure_id")).otherwise(F.col("expenditure_id")),
        "expenditure_item_id": F.when(created, F.col("_item_id")).otherwise(F.col("expenditure_item_id")),
    }).drop("_item_id", "_expenditure_id", "_reason", "_ref_text", "import_ok", "_rejected")


def outbound_purge(rows: DataFrame, run_requests: DataFrame) -> DataFrame:
    """Outbound rows left after deleting batches whose import failed or that hold a rejection."""
    outbound = rows.where(F.col("outbound_txn_interface_id").isNotNull())
    failed = import_verdicts(run_requests).where(~F.col("import_ok")).select(*BATCH_KEY)
    return outbound.join(failed, BATCH_KEY, "left_anti").join(batch_rejections(rows), BATCH_KEY, "left_anti")


def staging_batch_status(rows: DataFrame, run_requests: DataFrame) -> DataFrame:
    """READY rows of batches with an import verdict, after the verdict.

    Failed import: ERROR 'Import failed'. Clean import without any rejected row
    in the batch: CREATED, code S, no message. Otherwise unchanged; the
    rejections are applied by ``apply_rejections``.
    """
    verdicts = import_verdicts(run_requests).drop("request_id")
    ready = rows.where(status_is(READY)).join(verdicts, BATCH_KEY)
    rejected = batch_rejections(rows).withColumn("_rejected", F.lit(True))
    ready = ready.join(rejected, BATCH_KEY, "left")
    failed = ~F.col("import_ok")
    created = F.col("import_ok") & F.col("_rejected").isNull()
    return ready.withColumns({
        "status": F.when(failed, F.lit(ERROR)).when(created, F.lit(CREATED)).otherwise(F.col("status")),
        "transaction_status_code": F.when(created, F.lit("S")).otherwise(F.col("transaction_status_code")),
        "status_message": F.when(failed, F.lit(IMPORT_FAILED)).when(created, F.lit(None).cast("string"))
        .otherwise(F.col("status_message")),
    }).drop("import_ok", "_rejected")


def apply_rejections(rows: DataFrame, rejection_text: DataFrame) -> DataFrame:
    """READY rows still in the outbound table, in batches where the importer rejected a READY row.

    Each becomes ERROR with the outbound status code, rejection code and the
    readable text of that code. ``rejection_text`` maps
    ``transaction_rejection_code`` to ``reason``.
    """
    ready = rows.where(status_is(READY))
    batches = ready.where(F.col("outbound_status_code") == F.lit("R")).select(*BATCH_KEY).distinct()
    left = ready.where(F.col("outbound_txn_interface_id").isNotNull()).join(batches, BATCH_KEY, "left_semi")
    reasons = rejection_text.select(
        F.col("transaction_rejection_code").alias("outbound_rejection_code"), F.col("reason").alias("_reason")
    )
    return left.join(reasons, "outbound_rejection_code", "left").withColumns({
        "status": F.lit(ERROR),
        "transaction_status_code": F.col("outbound_status_code"),
        "transaction_rejection_code": F.col("outbound_rejection_code"),
        "status_message": F.col("_reason"),
    }).drop("_reason")


def confirm_posted_rows(rows: DataFrame, items: DataFrame, ctx: RunContext) -> DataFrame:
    """The snapshot in which ELIGIBLE rows that were posted after all are CREATED, with the ids of their item.

    Such a row has no outbound row but a matching item: a run stopped after its
    import and before its status was written.
    """
    waiting = rows.where(status_is(ELIGIBLE) & F.col("outbound_txn_interface_id").isNull()).select(
        "orig_transaction_reference", *BATCH_KEY, F.col("orig_transaction_reference").cast("string").alias("_ref_text"))
    found = waiting.join(posted_items(items, waiting), [*BATCH_KEY, "_ref_text"]).select(
        "orig_transaction_reference", "_item_id", "_expenditure_id")
    posted = F.col("_item_id").isNotNull()
    changes = {
        "status": F.lit(CREATED), "transaction_status_code": F.lit("S"), "transaction_rejection_code": F.lit(None).cast("string"),
        "status_message": F.lit(None).cast("string"), "expenditure_id": F.col("_expenditure_id"),
        "expenditure_item_id": F.col("_item_id"), "last_updated_by": F.lit(ctx.user_id).cast("long"), "last_update_date": ctx.as_of_col(),
    }
    joined = rows.join(found, "orig_transaction_reference", "left")
    return joined.withColumns({c: F.when(posted, new).otherwise(F.col(c)) for c, new in changes.items()}).select(*rows.columns)


def backfill_posted_ids(rows: DataFrame, run_requests: DataFrame, items: DataFrame) -> DataFrame:
    """READY rows of cleanly imported batches with the ids of the item the import created.

    Clean: the latest import request succeeded and no row of the batch was
    rejected. The item matches on source, batch name (attribute9) and the
    reference as text; of several, the highest item id. NULL when none.
    """
    verdicts = import_verdicts(run_requests).where(F.col("import_ok")).select(*BATCH_KEY)
    ready = (
        rows.where(status_is(READY)).join(verdicts, BATCH_KEY, "left_semi")
        .join(batch_rejections(rows), BATCH_KEY, "left_anti")
        .withColumn("_ref_text", F.col("orig_transaction_reference").cast("string"))
    )
    posted = posted_items(items, ready)
    return ready.join(posted, ["transaction_source", "batch_name", "_ref_text"], "left").select(
        "orig_transaction_reference", F.col("_expenditure_id").alias("expenditure_id"),
        F.col("_item_id").alias("expenditure_item_id"),
    )
