WITH $corrected
SELECT $as_doubles FROM (SELECT $line_columns, order_ym, is_loss, change_id FROM corrected)
