"""Source table schemas. Codes are strings to preserve leading zeros."""

from millrace.functions.numbers import QUANTITY_TYPE as DEC
from millrace.functions.series import week_schema_fields

DESIGN_FIELDS = "style string, color string, size string"
SKU_FIELDS = f"{DESIGN_FIELDS}, back string"
YARN_FIELDS = "yarn_type string, yarn_color string"
GROUP_FIELDS = "planning_group string, color_group string"

SCHEMAS = {
    "products": f"""
        rec_no bigint, {SKU_FIELDS}, style_name string, color_name string, product_type string,
        dye_type string, running_line string, roll_size {DEC}, face_wt {DEC}, pieces int,
        sq_in {DEC}, {GROUP_FIELDS}, spec_style string,
        specs array<struct<spec_no int, process string, master string, approved string,
            active string, face_wt {DEC}, machine string, epn string>>,
        aliases array<struct<style string, color string, size string>>,
        recipe array<struct<seq int, alternate int, beam string, yarn_id string, {YARN_FIELDS},
            oz_per_sy {DEC}>>,
        greige struct<notes string, backorder {DEC}, usage_override {DEC}, donor_style string,
            is_sample boolean, is_dropped boolean>""",
    "forecasts": f"row_no bigint, {SKU_FIELDS}, {week_schema_fields('string', 'fc_w')}",
    "order_lines": f"""
        order_no bigint, order_line int, {SKU_FIELDS}, order_class string, entry_day int,
        net_sy {DEC}, qty {DEC}, shipped_qty {DEC}, uom string, promise_day int, warehouse string,
        complete string, cancel_code int, closed_day int, assigned_qty {DEC}, assigned_day int,
        assignments array<struct<prod_order bigint, qty {DEC}, promise_day int, flag string>>""",
    "stock_units": f"""
        roll string, kind string, {SKU_FIELDS}, status int, quality int, warehouse string,
        location string, dye_lot string, available_ft {DEC}, balance_ft {DEC}, sales_flag string,
        order_no bigint, order_line int, length_ft int, length_in int, width_ft int, width_in int,
        scheduled_color string, dye_date int, dye_flag string, plan_lot string, cases {DEC}""",
    "mill_orders": f"""
        prod_order bigint, kind string, {SKU_FIELDS}, qty {DEC}, completed_qty {DEC},
        promise_day int, warehouse string, seq int, complete string, status int, machine string,
        width_ft int, width_in int, waste array<struct<category string, lbs {DEC}>>""",
    "yarns": f"""
        rec_no bigint, {YARN_FIELDS}, {GROUP_FIELDS}, supplier string,
        blend array<struct<beam int, {YARN_FIELDS}, pct {DEC}>>,
        costs array<struct<warehouse string, cost {DEC}, waste_cost {DEC}>>,
        process_specs array<struct<file_no int, twist {DEC}, winder_speed {DEC},
            bar_pressure {DEC}, belt_speed {DEC}, temperature {DEC}, dew_point {DEC}>>""",
    "yarn_records": f"""
        kind string, {YARN_FIELDS}, lot string, order_no string, process string, warehouse string,
        status int, lbs {DEC}, done_lbs {DEC}, issued_lbs {DEC}, returned_lbs {DEC}, cones int,
        quality int, location string, record_day int, completed_day int, complete string,
        txn_type string""",
    "invoice_lines": f"""
        invoice bigint, line_no int, doc_type string, invoice_day int, calendar_day string,
        customer string, in_house string, salesperson string, territory bigint, style string,
        color string, category string, brand string, warehouse string, sy {DEC}, price {DEC},
        net_sales {DEC},
        rebates array<struct<contract string, rebate_type string, transaction_code string,
            accrual_month string, invoice_date string, rate {DEC}, accrual {DEC}>>""",
    "pay_lines": f"""
        trans_no bigint, employee bigint, name string, tax_id string, sex string,
        ethnicity_code int, state string, on_roster string, job_code int, job_name string,
        pay_freq string, employment_status string, salary {DEC}, periods int, wages {DEC},
        weeks int, unit int, company string, company_tax_id string, check_date date,
        period_end date, pay_code int, hours_paid {DEC}, hours_worked {DEC}, gross {DEC},
        plan string, plan_option string, description string, rate int, amount {DEC}""",
    "floor_events": f"""
        event_id bigint, roll string, parent_roll string, machine string, code string,
        event_day int, hhmmss int, user_code string, feet int, inches int, lbs {DEC},
        location string, warehouse string, {SKU_FIELDS}, posted_at timestamp_ntz""",
    "roll_measurements": """
        measure_no bigint, roll string, greige_roll string, process string, measure_day int,
        user_code string, warehouse string, style string, color string,
        before_length_ft int, before_length_in int, before_width_ft int, before_width_in int,
        after_length_ft int, after_length_in int, after_width_ft int, after_width_in int""",
    "machines": f"""
        rec_no bigint, machine string, machine_type string, description string, plant string,
        shifts array<struct<shift int, start_sec int, end_sec int, hours {DEC}>>,
        first_min {DEC}, subsequent_min {DEC}, eject_min {DEC}, measure_min {DEC}, speed {DEC},
        np string, std_knots {DEC}, std_setup {DEC}, std_weight {DEC}, std_header {DEC},
        std_beam {DEC}""",
    "inbox_files": "path string, modified timestamp_ntz, hidden boolean, content binary",
    "job_categories": "rec_no bigint, job_code int, job_category int",
    "demographic_codes": "rec_no bigint, sex string, ethnicity_code int, demo_code string",
    "establishments": """
        rec_no bigint, establishment string, address_1 string, address_2 string, city string,
        state string, zip string, industry_code int, activity string""",
}

# Numeric columns whose nulls are not filled with 0 on read. For most, reports distinguish "unknown"
# from zero. For day serials both mean "no date", and the raw column allows date filter pushdown.
PRESERVE_NULL_COLUMNS = {
    "order_lines": {"entry_day", "promise_day"},
    "mill_orders": {"promise_day"},
    "yarn_records": {"record_day"},
    "invoice_lines": {"invoice_day", "sy", "price", "net_sales"},
    "pay_lines": {"pay_code", "rate"},
    "floor_events": {"event_day", "hhmmss"},
    "roll_measurements": {"measure_day"},
    "machines": {"std_knots", "std_setup", "std_weight", "std_header", "std_beam"},
}
