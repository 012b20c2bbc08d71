-- Each agent's ten largest debts on contracts without a payment in over 30 days.
WITH last_paid AS (
    SELECT codigo_proforma, max(fecha_pago) AS ultimo_pago FROM collections GROUP BY ALL
)
SELECT
    asesor,
    row_number() OVER (PARTITION BY asesor ORDER BY deuda_neta DESC, codigo_proforma) AS puesto,
    codigo_proforma, proyecto, documento_cliente, deuda_neta, ultimo_pago,
    $run_date - coalesce(ultimo_pago, fecha_minuta) AS dias_sin_pago
FROM contract_book
LEFT JOIN last_paid USING (codigo_proforma)
WHERE deuda_neta > 0 AND dias_sin_pago > 30
QUALIFY puesto <= 10
