SELECT ['month', 'department', NULL, 'total'][grouping(department, bill_month) + 1] AS grain,
    department, bill_month, count(*) AS bill_lines, coalesce(sum(amount), 0)::DOUBLE AS billed,
    coalesce(sum(-amount) FILTER (amount < 0), 0)::DOUBLE AS refunded,
    coalesce(sum(amount) FILTER (paid_on IS NOT NULL), 0)::DOUBLE AS paid
FROM (SELECT *, ${month: billed_at} AS bill_month FROM bills)
GROUP BY ROLLUP (department, bill_month) HAVING count(*) > 0
