-- Each contract's state, and its state a month before, at the end of every closed month.
WITH months AS (
    SELECT
        codigo_proforma,
        unnest(generate_series(date_trunc('month', min(fecha_vcto)), $run_date, INTERVAL 1 MONTH))
            ::DATE AS mes
    FROM installment_settlement
    GROUP BY codigo_proforma
),
states AS (
    SELECT
        codigo_proforma, mes,
        last_day(mes) - min(fecha_vcto) FILTER ((fecha_cubierta <= last_day(mes)) IS NOT TRUE)
            AS dias,
        CASE WHEN dias IS NULL THEN 'pagado' WHEN dias <= 0 THEN 'vigente'
            WHEN dias <= 30 THEN '1-30' WHEN dias <= 60 THEN '31-60'
            WHEN dias <= 90 THEN '61-90' ELSE '91+' END AS hacia
    FROM months
    JOIN installment_settlement USING (codigo_proforma)
    WHERE last_day(mes) <= $run_date
    GROUP BY codigo_proforma, mes
)
SELECT mes, lag(hacia) OVER (PARTITION BY codigo_proforma ORDER BY mes) AS desde, hacia
FROM states
