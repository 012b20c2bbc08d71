-- Each contract's installments against its price.
WITH standing AS (
    SELECT cuotas.*, codigo_proforma
    FROM cuotas
    JOIN unidades ON unidades.id = unidad_id
    WHERE estado IS DISTINCT FROM 'anulado'
)
SELECT
    codigo_proforma, precio,
    count(id) AS n_cuotas,
    coalesce(sum(monto_programado), 0) AS programado,
    coalesce(sum(monto_programado) FILTER (estado IN ('pendiente', 'por_cobrar')), 0) AS abierto,
    programado - precio AS diferencia,
    if(n_cuotas = 0, 'sin_cronograma', ['falta', 'cuadra', 'excede'][2 + sign(diferencia)::INT])
        AS resultado
FROM contract_book
LEFT JOIN standing USING (codigo_proforma)
GROUP BY codigo_proforma, precio
