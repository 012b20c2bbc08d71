-- Open installments per client, contract and item type.
SELECT
    nombres_cliente AS cliente,
    codigo_proforma AS unidad,
    if(tipo = 'estacionamiento', 'EST', 'DEP') AS tipo_item,
    sum(monto_programado) AS total_por_cobrar,
    max(fecha_vcto) AS fecha_vencimiento
FROM open_installments
JOIN clientes ON clientes.id = cliente_id
JOIN unidades ON unidades.id = unidad_id
GROUP BY ALL
