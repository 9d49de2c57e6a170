daily AS (
    SELECT entity_name, invoice_date AS ds, sum(net_amount_usd) AS amount FROM invoice_fact
    WHERE invoice_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.entity_name, c.calendar_date AS metric_time__day, CAST(sum(a.amount) AS DECIMAL(38,10)) AS revenue_ytd
FROM cal c JOIN daily a
  ON year(a.ds) = year(c.calendar_date) AND a.ds <= c.calendar_date
GROUP BY 1, 2
