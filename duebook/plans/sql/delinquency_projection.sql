-- Expected contracts per state over the next 24 months.
WITH RECURSIVE states AS (
    SELECT unnest(['vigente', '1-30', '31-60', '61-90', '91+', 'pagado']) AS estado
),
chances AS (
    SELECT desde, hacia, sum(n_contratos) / sum(sum(n_contratos)) OVER (PARTITION BY desde) AS p
    FROM delinquency_roll_rates
    GROUP BY desde, hacia
    UNION ALL
    SELECT estado, estado, 1 FROM states ANTI JOIN delinquency_roll_rates ON desde = estado
),
projected AS (
    SELECT 0 AS meses, estado, count(mes)::DOUBLE AS contratos
    FROM states
    LEFT JOIN month_end_states
        ON hacia = estado AND mes = date_trunc('month', $run_date + 1) - INTERVAL 1 MONTH
    GROUP BY estado
    UNION ALL
    SELECT meses + 1, hacia, sum(contratos * p)
    FROM projected
    JOIN chances ON desde = estado
    WHERE meses < 24
    GROUP BY meses, hacia
)
SELECT * FROM projected
