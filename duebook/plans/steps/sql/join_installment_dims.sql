SELECT
    open_installments.id, nombres_cliente AS cliente, codigo_proforma AS unidad,
    if(tipo = 'estacionamiento', 'EST', 'DEP') AS tipo_item, monto_programado, fecha_vcto
FROM open_installments
JOIN clientes ON clientes.id = cliente_id
JOIN unidades ON unidades.id = unidad_id
