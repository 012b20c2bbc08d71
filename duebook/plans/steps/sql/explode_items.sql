SELECT codigo_proforma, tipo_item, codigo_item, precio_item, cliente, proyecto, asesor
FROM sold_items
