WITH $lines
SELECT row_id, sales::DOUBLE AS sales, profit::DOUBLE AS profit, profit_margin FROM lines
