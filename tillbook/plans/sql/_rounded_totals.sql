round(sum(sales), 2)::DOUBLE AS revenue, round(sum(profit), 2)::DOUBLE AS profit
