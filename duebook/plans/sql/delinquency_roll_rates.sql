-- Moves between arrears bands per month.
SELECT
    mes, desde, hacia,
    count(*) AS n_contratos,
    count(*) / sum(count(*)) OVER (PARTITION BY mes, desde) AS tasa
FROM month_end_states
WHERE desde <> 'pagado'
GROUP BY mes, desde, hacia
