WITH $lines
SELECT row_id, discount, $discount_band AS discount_band FROM lines
