-- The installment export with its amounts and dates read.
SELECT
    codigo_proforma,
    estado,
    tipo,
    CASE WHEN regexp_full_match(trim(monto_programado, $white_space), '-?\d+(\.\d+)?')
        THEN TRY_CAST(trim(monto_programado, $white_space) AS DECIMAL(18, 2))
    END AS monto_programado,
    stated_dates.fecha AS fecha_vcto,
    nombres_cliente,
    apellidos_cliente,
    documento_cliente
FROM cuotas_export
LEFT JOIN stated_dates ON stated_dates.texto = trim(fecha_vcto, $white_space)
