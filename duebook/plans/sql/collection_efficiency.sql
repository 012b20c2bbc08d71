-- Due against collected, per project and due month.
WITH applied AS (
    SELECT
        cuota_id,
        sum(monto_aplicado) FILTER (dias_atraso <= 0) AS puntual,
        sum(monto_aplicado) FILTER (dias_atraso BETWEEN 1 AND 30) AS en_30,
        sum(monto_aplicado) FILTER (dias_atraso > 30) AS tarde
    FROM installment_allocation
    GROUP BY ALL
)
SELECT
    codigo_proyecto,
    date_trunc('month', fecha_vcto)::DATE AS mes,
    count(*) AS n_cuotas,
    sum(monto_programado) AS programado,
    coalesce(sum(puntual), 0) AS cobrado_a_tiempo,
    coalesce(sum(en_30), 0) AS cobrado_30,
    coalesce(sum(tarde), 0) AS cobrado_tarde,
    sum(saldo) AS saldo,
    cobrado_a_tiempo / programado AS eficiencia
FROM installment_settlement
LEFT JOIN applied USING (cuota_id)
GROUP BY codigo_proyecto, mes
