-- Open installments of the export per pseudonymized client, contract and item type.
SELECT
    cliente_anon, unidad_anon, tipo_item,
    coalesce(sum(monto_programado), 0) AS total_por_cobrar,
    max(fecha_vcto) AS fecha_vencimiento
FROM pseudonymized_export
WHERE estado IN ('pendiente', 'por_cobrar')
GROUP BY ALL
