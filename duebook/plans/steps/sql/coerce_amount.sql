SELECT
    codigo_proforma, monto_programado,
    coalesce(TRY_CAST(
        regexp_extract(trim(monto_programado, $white_space), '\A-?\d+(\.\d+)?\z') AS DECIMAL(18, 2)
    ), 0) AS monto
FROM cuotas_export
