-- Open installments per project and arrears band.
WITH bands AS (
    SELECT
        codigo_proyecto,
        CASE
            WHEN fecha_vcto IS NULL THEN 'sin_fecha'
            WHEN fecha_vcto >= $run_date THEN 'vigente'
            WHEN fecha_vcto >= $run_date - 30 THEN '1-30'
            WHEN fecha_vcto >= $run_date - 60 THEN '31-60'
            WHEN fecha_vcto >= $run_date - 90 THEN '61-90'
            ELSE '91+'
        END AS tramo,
        count(*) AS n_cuotas,
        count(DISTINCT codigo_proforma) AS n_contratos,
        coalesce(sum(monto_programado), 0) AS monto
    FROM open_installments
    LEFT JOIN unidades ON unidades.id = unidad_id
    GROUP BY ALL
)
SELECT *, monto / nullif(sum(monto) OVER (PARTITION BY codigo_proyecto), 0) AS participacion
FROM bands
