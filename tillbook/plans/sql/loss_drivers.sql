WITH $lines
SELECT
    category, sub_category, $discount_band AS discount_band,
    count(*) AS line_items,
    count(*) FILTER (is_loss) AS loss_lines,
    loss_lines / line_items AS loss_rate,
    coalesce(-sum(profit) FILTER (is_loss), 0)::DOUBLE AS loss_amount,
    loss_amount / (SELECT -sum(profit) FROM lines WHERE is_loss) AS share_of_losses
FROM lines
GROUP BY 1, 2, 3
