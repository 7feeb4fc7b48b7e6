-- use: visit_cols
SELECT source_id, tab, visit_code, row_no FROM visit_first
