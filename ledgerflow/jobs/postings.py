"""Posting jobs: reserve accrual, cost reclassification and the run entry point.

The jobs that stage postings write the new interface snapshot (and, after a
transfer, the outbound table and diagnostics) into a fresh run folder, then
return their per-project result read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.jobs.common import context, run_folder, tables, typed
from ledgerflow.plans import cost as C
from ledgerflow.plans import provision as PV
from ledgerflow.plans import run as R
from ledgerflow.plans.cycle import posting_cycle as cycle
from ledgerflow.operators.staging import staging_upsert as upsert
from ledgerflow.sinks import RunStore, write_table
from ledgerflow.sources.current import CurrentTables
from ledgerflow.sources.tables import Tables

RESERVE_COLUMNS = (
    "project_id bigint, outcome string, cost_budget decimal(18,2), revenue_budget decimal(18,2), "
    "revenue_to_date decimal(18,2), booked_reserve decimal(18,2), reserve decimal(18,2)"
)


def _filters(project_number, project_type, unit) -> PV.ProjectFilters:
    return PV.ProjectFilters(project_number, project_type, unit)


def project_reserve_today(spark: SparkSession, data_dir: str, project_number: str | None = None,
                          project_type: str | None = None, unit: str | None = None, **ctx) -> DataFrame:
    """Read-only: the reserve each eligible project should book today, with its inputs."""
    today = PV.project_reserve_today(tables(spark, data_dir), context(**ctx), _filters(project_number, project_type, unit))
    return typed(today, RESERVE_COLUMNS)


def reserve_by_product_line(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """Today's reserve per operating unit and product line, for review before posting."""
    t = tables(spark, data_dir)
    c = context(**ctx)
    summary = PV.reserve_by_product_line(PV.project_reserve_today(t, c), t.projects, t.ref_codes, c)
    return typed(summary, "unit_short_name string, product_line string, n_projects bigint, n_post bigint, "
                          "reserve_to_post decimal(18,2)")


def provision_outcomes(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """Why each eligible project posts a reserve or not."""
    return PV.project_reserve_today(tables(spark, data_dir), context(**ctx)).select("project_id", "outcome")


def reserve_amount(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """The exact, once-rounded reserve of each project whose formula can be evaluated."""
    today = PV.project_reserve_today(tables(spark, data_dir), context(**ctx))
    return today.where(F.col("outcome").isin("ZERO_RESERVE", "POST")).select("project_id", "reserve")


def ordered_project_cutoff(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """The stop-at-first-failure rule: projects after the first failed one are HALTED."""
    today = PV.project_reserve_today(tables(spark, data_dir), context(**ctx)).select("project_id", "outcome")
    # Stored, because the first failed project and the result both need every outcome.
    return PV.ordered_project_cutoff(write_table(today, run_folder(spark, "ordered_project_cutoff"), "outcomes"))


def provision_formula_text(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """Audit comment and revenue split text of each posting project."""
    return PV.provision_formula_text(PV.project_reserve_today(tables(spark, data_dir), context(**ctx)))


def provision_rows(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """The posting row staged for each project whose reserve posts."""
    t = tables(spark, data_dir)
    c = context(**ctx)
    rows = PV.provision_rows(PV.project_reserve_today(t, c), t.ref_codes, c)
    return rows.select(
        "project_id", "task_id", "raw_cost", "quantity", "expenditure_item_date", "expenditure_ending_date",
        "attribute3", "attribute4", "attribute5", "attribute6", "attribute7", "attribute8", "attribute10",
        "status", "transaction_status_code",
    )


def staging_upsert(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """Stage the provision rows: retry a failed row of the same key, else insert; writes the snapshot."""
    t = tables(spark, data_dir)
    c = context(**ctx)
    folder = run_folder(spark, "staging_upsert")
    today = write_table(PV.project_reserve_today(t, c), folder, "reserve")
    staged = PV.provision_rows(today, t.ref_codes, c)
    snapshot, actions = upsert(t.interface_rows, staged, c)
    write_table(snapshot, folder, "interface_rows")
    return write_table(actions.select("project_id", "action", "orig_transaction_reference"), folder, "actions")


def warranty_provision_run(spark: SparkSession, data_dir: str, project_number: str | None = None,
                           project_type: str | None = None, unit: str | None = None, **ctx) -> DataFrame:
    """Accrue and stage the reserve of every eligible project; writes snapshot and diagnostics."""
    t = tables(spark, data_dir)
    c = context(**ctx)
    folder = run_folder(spark, "warranty_provision_run")
    run = PV.warranty_provision_run(t, c, _filters(project_number, project_type, unit), store=RunStore(folder))
    write_table(run.interface_rows, folder, "interface_rows")
    outcomes = write_table(typed(run.outcomes,
                                 "project_id bigint, project_number string, outcome string, "
                                 "cost_budget decimal(18,2), revenue_budget decimal(18,2), "
                                 "revenue_to_date decimal(18,2), booked_reserve decimal(18,2), "
                                 "reserve decimal(18,2), is_retry boolean, orig_transaction_reference bigint"),
                           folder, "outcomes")
    first_leg = outcomes.select("project_id", F.col("reserve").alias("amount"))
    diag = R.run_diagnostics(
        outcomes.select("project_id", "outcome", F.lit(None).cast("string").alias("transfer_status")),
        outcomes.select("project_id", "project_number"), first_leg,
    )
    write_table(diag, folder, "diagnostics")
    return outcomes


def reserve_rerun_check(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """After a clean import of a provision run, what a second run on the same day would post."""
    store = RunStore(run_folder(spark, "reserve_rerun_check"))
    return PV.reserve_rerun_check(tables(spark, data_dir), context(**ctx), store=store)


def cost_pair_rows(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """Two balancing posting rows per project with outstanding warranty cost."""
    t = tables(spark, data_dir)
    c = context(**ctx)
    legs = C.cost_pair_rows(C.cost_outcomes(t, c), t.ref_codes, c)
    return typed(legs, "project_id bigint, leg int, expenditure_type string, raw_cost decimal(18,2), "
                       "expenditure_comment string")


def warranty_cost_run(spark: SparkSession, data_dir: str, project_number: str | None = None,
                      project_type: str | None = None, unit: str | None = None,
                      cost_types: str = "Warranty Charge|Warranty Offset", **ctx) -> DataFrame:
    """Reclassify outstanding warranty cost as balanced pairs and stage them; writes the snapshot."""
    t = tables(spark, data_dir)
    c = context(cost_types=cost_types, **ctx)
    folder = run_folder(spark, "warranty_cost_run")
    run = C.warranty_cost_run(t, c, _filters(project_number, project_type, unit), store=RunStore(folder))
    write_table(run.interface_rows, folder, "interface_rows")
    return write_table(typed(run.outcomes, "project_id bigint, outcome string, leg int, expenditure_type string, "
                                           "amount decimal(18,2), is_retry boolean, "
                                           "orig_transaction_reference bigint"), folder, "outcomes")


def _warranty_run(spark: SparkSession, data_dir: str, source: str, project_number, project_type, unit,
                  halt_on_first_error: bool, **ctx) -> tuple[str, R.WarrantyRun]:
    t = tables(spark, data_dir)
    c = context(halt_on_first_error=halt_on_first_error, **ctx)
    folder = run_folder(spark, "warranty_run")
    run = R.warranty_run(t, c, source, _filters(project_number, project_type, unit), store=RunStore(folder))
    return folder, run


def warranty_run(spark: SparkSession, data_dir: str, source: str = "Warranty Provision",
                 project_number: str | None = None, project_type: str | None = None, unit: str | None = None,
                 halt_on_first_error: bool = False, **ctx) -> DataFrame:
    """Run the provision or cost job by source, then transfer; writes snapshots and diagnostics."""
    folder, run = _warranty_run(spark, data_dir, source, project_number, project_type, unit,
                                halt_on_first_error, **ctx)
    write_table(run.diagnostics, folder, "diagnostics")
    return write_table(run.outcomes, folder, "outcomes")


def run_diagnostics(spark: SparkSession, data_dir: str, source: str = "Warranty Provision",
                    project_number: str | None = None, project_type: str | None = None, unit: str | None = None,
                    halt_on_first_error: bool = False, **ctx) -> DataFrame:
    """Per project and stage, why a run skipped, posted or rejected it."""
    folder, run = _warranty_run(spark, data_dir, source, project_number, project_type, unit,
                                halt_on_first_error, **ctx)
    write_table(run.outcomes, folder, "outcomes")
    return write_table(run.diagnostics, folder, "diagnostics")


def provision_restart(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """Resume an interrupted provision run: reconcile, then export; stages nothing new."""
    t = tables(spark, data_dir)
    folder = run_folder(spark, "provision_restart")
    result = R.provision_restart(t, context(**ctx), store=RunStore(folder))
    return write_table(result.actions, folder, "actions")


def provision_restart_actions(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """What a restart does to each provision posting: status before and after, and the action; writes what the restart writes."""
    return provision_restart(spark, data_dir, **ctx).drop("project_id").select(
        "orig_transaction_reference", "batch_name", "status_before", "status_after", "action")


def posting_cycle(spark: SparkSession, data_dir: str | Tables, folder: str | None = None, **ctx) -> DataFrame:
    """Reconcile, accrue, reclassify and export in one go, each job starting from what the one before wrote.

    ``folder`` keeps the current interface and outbound tables from one cycle
    to the next; without it the cycle starts from the tables given.
    """
    current = CurrentTables(spark, folder or run_folder(spark, "posting_cycle"))
    return typed(cycle(tables(spark, data_dir), context(**ctx), current),
                 "source string, project_id bigint, outcome string, amount decimal(18,2), transfer_status string")
