SELECT payer,
    CASE WHEN days > 90 THEN '91+' WHEN days > 60 THEN '61-90' WHEN days > 30 THEN '31-60'
         ELSE '0-30' END AS age_band,
    count(*) AS open_lines, sum(amount)::DOUBLE AS open_amount,
    sum(amount)::DOUBLE / (sum(sum(amount)) OVER (PARTITION BY payer))::DOUBLE AS payer_share
FROM (SELECT *, DATE '2025-12-31' - billed_at::DATE AS days FROM bills)
WHERE amount > 0 AND days >= 0 AND (paid_on IS NULL OR paid_on > DATE '2025-12-31')
GROUP BY payer, age_band
