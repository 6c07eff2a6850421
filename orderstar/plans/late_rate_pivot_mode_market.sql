SELECT shipping_mode,
    (count(*) FILTER (WHERE market = 'Europe' AND late_delivery_risk = 1)) / nullif(count(late_delivery_risk) FILTER (WHERE market = 'Europe'), 0) AS europe,
    (count(*) FILTER (WHERE market = 'LATAM' AND late_delivery_risk = 1)) / nullif(count(late_delivery_risk) FILTER (WHERE market = 'LATAM'), 0) AS latam,
    (count(*) FILTER (WHERE market = 'Pacific Asia' AND late_delivery_risk = 1)) / nullif(count(late_delivery_risk) FILTER (WHERE market = 'Pacific Asia'), 0) AS pacific_asia,
    (count(*) FILTER (WHERE market = 'USCA' AND late_delivery_risk = 1)) / nullif(count(late_delivery_risk) FILTER (WHERE market = 'USCA'), 0) AS usca,
    (count(*) FILTER (WHERE market = 'Africa' AND late_delivery_risk = 1)) / nullif(count(late_delivery_risk) FILTER (WHERE market = 'Africa'), 0) AS africa
FROM fact_wide GROUP BY shipping_mode
