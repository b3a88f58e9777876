"""Every job with reference SQL gives the SQL's rows, on the small tables and
on the copy with odd rows (NULLs, repeated rows, repeated keys)."""

import pytest

from ledgerhouse.plans import audits, dashboard, denylists, history, ledger, reports, staging, warehouse
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (staging.drop_blank_rows, staging.DROP_BLANK_ROWS_SQL),
    (staging.parse_payment_dates, staging.PARSE_PAYMENT_DATES_SQL),
    (staging.parse_amounts, staging.PARSE_AMOUNTS_SQL),
    (staging.supersede_resent_files, staging.SUPERSEDE_RESENT_FILES_SQL),
    (denylists.mask_withheld_suppliers, denylists.MASK_WITHHELD_SUPPLIERS_SQL),
    (denylists.mask_withheld_suppliers_trimmed, denylists.MASK_WITHHELD_SUPPLIERS_TRIMMED_SQL),
    (ledger.clean_ledger, ledger.CLEAN_LEDGER_SQL),
    (denylists.repair_denylist_xml, denylists.REPAIR_DENYLIST_XML_SQL),
    (denylists.invalid_denylist_docs, denylists.INVALID_DENYLIST_DOCS_SQL),
    (denylists.denylist_names, denylists.DENYLIST_NAMES_SQL),
    (denylists.denylist_count, denylists.DENYLIST_COUNT_SQL),
    (denylists.denylist_preview, denylists.DENYLIST_PREVIEW_SQL),
    (denylists.blocked_name_keys, denylists.BLOCKED_NAME_KEYS_SQL),
    (denylists.exclude_denied_trimmed, denylists.EXCLUDE_DENIED_TRIMMED_SQL),
    (denylists.exclude_denied_squashed, denylists.EXCLUDE_DENIED_SQUASHED_SQL),
    (denylists.denylist_matches, denylists.DENYLIST_MATCHES_SQL),
    (denylists.suppliers_in_list, denylists.SUPPLIERS_IN_LIST_SQL),
    (warehouse.dim_date, warehouse.DIM_DATE_SQL),
    (warehouse.build_warehouse, warehouse.BUILD_WAREHOUSE_SQL),
    (warehouse.warehouse_constraint_check, warehouse.WAREHOUSE_CONSTRAINT_CHECK_SQL),
    (reports.top_suppliers_overall, reports.TOP_SUPPLIERS_OVERALL_SQL),
    (reports.top_suppliers_monthly, reports.TOP_SUPPLIERS_MONTHLY_SQL),
    (reports.expense_types_above_average, reports.EXPENSE_TYPES_ABOVE_AVERAGE_SQL),
    (reports.expense_types_above_average_period, reports.EXPENSE_TYPES_ABOVE_AVERAGE_PERIOD_SQL),
    (reports.expense_type_mean_total, reports.EXPENSE_TYPE_MEAN_TOTAL_SQL),
    (reports.expense_area_rank_movement, reports.EXPENSE_AREA_RANK_MOVEMENT_SQL),
    (reports.expense_area_rank_movement_calendar, reports.EXPENSE_AREA_RANK_MOVEMENT_CALENDAR_SQL),
    (reports.supplier_time_hierarchy, reports.SUPPLIER_TIME_HIERARCHY_SQL),
    (reports.supplier_time_hierarchy_yearly_reset, reports.SUPPLIER_TIME_HIERARCHY_YEARLY_RESET_SQL),
    (reports.export_time_hierarchy_csv, reports.EXPORT_TIME_HIERARCHY_CSV_SQL),
    (dashboard.supplier_spend_by_entity_and_type, dashboard.SUPPLIER_SPEND_BY_ENTITY_AND_TYPE_SQL),
    (history.supplier_label_changes, history.SUPPLIER_LABEL_CHANGES_SQL),
    (history.spend_as_known, history.SPEND_AS_KNOWN_SQL),
    (dashboard.spend_overview, dashboard.SPEND_OVERVIEW_SQL),
    (dashboard.monthly_spend_trend, dashboard.MONTHLY_SPEND_TREND_SQL),
    (dashboard.expense_type_breakdown, dashboard.EXPENSE_TYPE_BREAKDOWN_SQL),
    (dashboard.expense_area_breakdown, dashboard.EXPENSE_AREA_BREAKDOWN_SQL),
    (dashboard.entity_monthly_spend, dashboard.ENTITY_MONTHLY_SPEND_SQL),
    (dashboard.monthly_spend_by_supplier, dashboard.MONTHLY_SPEND_BY_SUPPLIER_SQL),
    (dashboard.supplier_concentration, dashboard.SUPPLIER_CONCENTRATION_SQL),
    (dashboard.credit_notes_by_supplier, dashboard.CREDIT_NOTES_BY_SUPPLIER_SQL),
    (dashboard.supplier_activity, dashboard.SUPPLIER_ACTIVITY_SQL),
    (dashboard.withheld_spend_by_month, dashboard.WITHHELD_SPEND_BY_MONTH_SQL),
    (dashboard.spend_time_rollup, dashboard.SPEND_TIME_ROLLUP_SQL),
    (audits.unparsed_dates, audits.UNPARSED_DATES_SQL),
    (audits.unparsed_amounts, audits.UNPARSED_AMOUNTS_SQL),
    (audits.blank_row_count, audits.BLANK_ROW_COUNT_SQL),
    (audits.excluded_row_counts, audits.EXCLUDED_ROW_COUNTS_SQL),
    (audits.denylisted_spend_by_supplier, audits.DENYLISTED_SPEND_BY_SUPPLIER_SQL),
    (audits.staging_width_violations, audits.STAGING_WIDTH_VIOLATIONS_SQL),
    (audits.late_files, audits.LATE_FILES_SQL),
    (audits.late_payment_rows, audits.LATE_PAYMENT_ROWS_SQL),
    (audits.file_row_count_reconciliation, audits.FILE_ROW_COUNT_RECONCILIATION_SQL),
    (audits.header_layout_check, audits.HEADER_LAYOUT_CHECK_SQL),
    (audits.duplicate_payment_rows, audits.DUPLICATE_PAYMENT_ROWS_SQL),
    (audits.duplicate_payment_candidates, audits.DUPLICATE_PAYMENT_CANDIDATES_SQL),
    (audits.resent_file_changes, audits.RESENT_FILE_CHANGES_SQL),
    (audits.supplier_name_variants, audits.SUPPLIER_NAME_VARIANTS_SQL),
    (audits.supplier_squashed_keys, audits.SUPPLIER_SQUASHED_KEYS_SQL),
    (audits.remaining_suppliers, audits.REMAINING_SUPPLIERS_SQL),
]

# Reports whose row order is part of the result, with the columns that fix it.
ORDERED = {
    "top_suppliers_overall": ["supplier_name", "total_spend"],
    "expense_types_above_average": ["two_month_spend"],
    "expense_area_rank_movement": ["year", "month_name", "rank_position"],
    "supplier_time_hierarchy": ["year", "supplier_rank"],
    "top_suppliers_monthly": ["year", "month_name", "rank_position"],
    "remaining_suppliers": ["supplier"],
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    d = data_dir(folder)
    order = ORDERED.get(job.__name__)
    assert_same_rows(job(spark, d), sql, d, ordered=order is not None, order_cols=order)
