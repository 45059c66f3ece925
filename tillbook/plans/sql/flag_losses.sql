WITH $lines
SELECT row_id, profit::DOUBLE AS profit, is_loss FROM lines
