* REPLACE (sales::DOUBLE AS sales, profit::DOUBLE AS profit)
