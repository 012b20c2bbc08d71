-- Per project, the Kaplan-Meier estimate of an installment staying unpaid.
WITH durations AS (
    SELECT
        codigo_proyecto,
        dias_mora AS dias,
        (sum(count(*)) OVER (PARTITION BY codigo_proyecto ORDER BY dias_mora DESC))::BIGINT
            AS en_riesgo,
        count(fecha_cubierta) AS n_cubiertas,
        count(*) FILTER (fecha_cubierta IS NULL) AS n_censuradas
    FROM installment_settlement
    WHERE fecha_vcto <= $run_date
    GROUP BY codigo_proyecto, dias_mora
)
SELECT
    *,
    product(1 - n_cubiertas / en_riesgo) OVER (PARTITION BY codigo_proyecto ORDER BY dias)
        AS supervivencia
FROM durations
