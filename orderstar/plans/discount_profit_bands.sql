SELECT discount_rate, count(*) AS lines, avg(profit_ratio) AS avg_profit_ratio, sum(profit_per_order) AS profit,
    (count(*) FILTER (WHERE profit_per_order < 0)) / nullif(count(profit_per_order), 0) AS loss_share
FROM fact GROUP BY discount_rate
