sum(sales)::DOUBLE AS total_revenue,
sum(profit)::DOUBLE AS total_profit,
sum(profit)::DOUBLE / sum(sales)::DOUBLE AS profit_margin
