-- Contracts whose open installments differ between the export and the warehouse.
WITH stored AS (
    SELECT codigo_proforma, count(*) AS n, sum(monto_programado) AS monto
    FROM open_installments
    JOIN unidades ON unidades.id = unidad_id
    GROUP BY ALL
),
exported AS (
    SELECT codigo_proforma, count(*) AS n, sum(monto_programado) AS monto
    FROM typed_export
    WHERE estado IN ('pendiente', 'por_cobrar')
    GROUP BY ALL
)
SELECT
    codigo_proforma,
    CASE WHEN exported.n IS NULL THEN 'solo_almacen'
        WHEN stored.n IS NULL THEN 'solo_export' ELSE 'difiere' END AS resultado,
    coalesce(stored.n, 0) AS n_almacen,
    coalesce(stored.monto, 0) AS monto_almacen,
    coalesce(exported.n, 0) AS n_export,
    coalesce(exported.monto, 0) AS monto_export,
    monto_export - monto_almacen AS diferencia
FROM stored
FULL JOIN exported USING (codigo_proforma)
WHERE codigo_proforma IS NOT NULL AND (n_almacen <> n_export OR diferencia <> 0)
