WITH $lines
SELECT row_id, order_date, ship_date, fulfillment_days FROM lines
