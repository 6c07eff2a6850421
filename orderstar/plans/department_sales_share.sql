SELECT department_name, sum(item_total) AS sales, sum(item_total) / sum(sum(item_total)) OVER () AS share
FROM staged GROUP BY department_name
