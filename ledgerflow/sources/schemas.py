"""Fixed schemas of the input tables, as Spark DDL.

Reading with a declared schema keeps column types stable across files and
partitions (no inference pass, no drift when one file lacks a value), and lets
Catalyst prune nested fields of the list columns before they are decoded.
"""

from __future__ import annotations

LOOKUPS = (
    "lookup_type STRING, lookup_code STRING, meaning STRING, description STRING, "
    "tag STRING, language STRING, enabled_flag STRING, "
    "start_date_active TIMESTAMP_NTZ, end_date_active TIMESTAMP_NTZ"
)

REF_CODES = "kind STRING, code_id BIGINT, org_id BIGINT, code STRING, name STRING"

GL_PERIODS = (
    "ledger_id BIGINT, period_name STRING, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, "
    "adjustment_period_flag STRING, closing_status STRING"
)

PROJECTS = (
    "project_id BIGINT, project_number STRING, name STRING, project_type STRING, org_id BIGINT, "
    "template_flag STRING, project_status_code STRING, carrying_out_organization_id BIGINT, "
    "parent_project_number STRING, gl_project_segment STRING, creation_date TIMESTAMP_NTZ, "
    "tasks ARRAY<STRUCT<task_id: BIGINT, task_number: STRING, task_name: STRING>>, "
    "classes ARRAY<STRUCT<class_category: STRING, class_code: STRING>>"
)

BUDGET_VERSIONS = (
    "budget_version_id BIGINT, project_id BIGINT, budget_type_code STRING, "
    "budget_status_code STRING, version_number BIGINT, revenue DECIMAL(18,2), "
    "baselined_date TIMESTAMP_NTZ, "
    "lines ARRAY<STRUCT<resource_assignment_id: BIGINT, task_id: BIGINT, raw_cost: DECIMAL(18,2)>>"
)

DRAFT_REVENUES = (
    "project_id BIGINT, draft_revenue_num BIGINT, generation_error_flag STRING, "
    "released_date TIMESTAMP_NTZ, transfer_status_code STRING, "
    "items ARRAY<STRUCT<line_num: BIGINT, amount: DECIMAL(18,2)>>"
)

INVOICES = (
    "customer_trx_id BIGINT, trx_number STRING, org_id BIGINT, project_number STRING, "
    "batch_source_id BIGINT, cust_trx_type_id BIGINT, complete_flag STRING, "
    "trx_date TIMESTAMP_NTZ, "
    "distributions ARRAY<STRUCT<account_class: STRING, amount: DECIMAL(18,2)>>"
)

PEOPLE = (
    "person_id BIGINT, full_name STRING, department_id BIGINT, salary DECIMAL(18,2), "
    "effective_start_date TIMESTAMP_NTZ"
)

EXPENDITURE_ITEMS = (
    "expenditure_item_id BIGINT, expenditure_id BIGINT, org_id BIGINT, project_id BIGINT, "
    "task_id BIGINT, expenditure_item_date TIMESTAMP_NTZ, expenditure_type STRING, "
    "transaction_source STRING, quantity DECIMAL(18,4), raw_cost DECIMAL(18,2), "
    "raw_cost_rate DECIMAL(18,4), acct_currency_code STRING, acct_burdened_cost DECIMAL(18,2), "
    "system_linkage_function STRING, job_id BIGINT, vendor_id BIGINT, po_line_id BIGINT, "
    "wip_resource_id BIGINT, inventory_item_id BIGINT, cost_dist_rejection_code STRING, "
    "cost_distributed_flag STRING, orig_transaction_reference STRING, attribute1 STRING, "
    "attribute6 STRING, attribute8 STRING, attribute9 STRING, attribute10 STRING, "
    "incurred_by_person_id BIGINT, expenditure_comment STRING, creation_date TIMESTAMP_NTZ, "
    "cost_lines ARRAY<STRUCT<line_num: BIGINT, amount: DECIMAL(18,2), "
    "burdened_cost: DECIMAL(18,2), transfer_status_code: STRING, denom_currency_code: STRING, "
    "system_reference2: STRING, gl_period_name: STRING, dr_code_combination_id: BIGINT, "
    "cr_code_combination_id: BIGINT>>"
)

INTERFACE_ROWS = (
    "orig_transaction_reference BIGINT, transaction_source STRING, batch_name STRING, "
    "org_id BIGINT, project_id BIGINT, task_id BIGINT, expenditure_type STRING, "
    "project_number STRING, task_number STRING, organization_name STRING, "
    "expenditure_item_date TIMESTAMP_NTZ, expenditure_ending_date TIMESTAMP_NTZ, "
    "quantity DECIMAL(18,4), raw_cost DECIMAL(18,2), burdened_cost DECIMAL(18,2), "
    "denom_raw_cost DECIMAL(18,2), expenditure_comment STRING, attribute1 STRING, "
    "attribute2 STRING, attribute3 STRING, attribute4 STRING, attribute5 STRING, "
    "attribute6 STRING, attribute7 STRING, attribute8 STRING, attribute9 STRING, "
    "attribute10 STRING, status STRING, status_message STRING, transaction_status_code STRING, "
    "transaction_rejection_code STRING, unmatched_negative_txn_flag STRING, interface_id BIGINT, "
    "expenditure_id BIGINT, expenditure_item_id BIGINT, outbound_txn_interface_id BIGINT, "
    "outbound_status_code STRING, outbound_rejection_code STRING, created_by BIGINT, "
    "creation_date TIMESTAMP_NTZ, last_updated_by BIGINT, last_update_date TIMESTAMP_NTZ"
)

GL_ACCOUNTS = (
    "code_combination_id BIGINT, concatenated_segments STRING, segment1 STRING, "
    "segment2 STRING, segment3 STRING, segment4 STRING, segment5 STRING, segment6 STRING, "
    "segment7 STRING, segment8 STRING, segment9 STRING, segment10 STRING, segment11 STRING, "
    "enabled_flag STRING, last_update_date TIMESTAMP_NTZ, last_updated_by BIGINT, "
    "balances ARRAY<STRUCT<ledger_id: BIGINT, period_name: STRING, "
    "begin_balance_dr: DECIMAL(18,2), begin_balance_cr: DECIMAL(18,2), "
    "period_net_dr: DECIMAL(18,2), period_net_cr: DECIMAL(18,2)>>"
)

RUN_REQUESTS = (
    "request_id BIGINT, program STRING, argument1 STRING, argument2 STRING, "
    "concurrent_request_id BIGINT, phase STRING, status STRING, requested_at TIMESTAMP_NTZ"
)

TABLE_SCHEMAS = {
    "lookups": LOOKUPS,
    "ref_codes": REF_CODES,
    "gl_periods": GL_PERIODS,
    "projects": PROJECTS,
    "budget_versions": BUDGET_VERSIONS,
    "draft_revenues": DRAFT_REVENUES,
    "invoices": INVOICES,
    "people": PEOPLE,
    "expenditure_items": EXPENDITURE_ITEMS,
    "interface_rows": INTERFACE_ROWS,
    "gl_accounts": GL_ACCOUNTS,
    "run_requests": RUN_REQUESTS,
}


def ddl_fields(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a 'name TYPE, ...' schema string; commas inside types are kept."""
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            part = ddl[start:i].strip()
            if part:
                name, dtype = part.split(" ", 1)
                fields.append((name, dtype.strip()))
            start = i + 1
    return fields
