SELECT codigo_proforma, id AS proceso_id, precio_venta_depa_soles, fecha_separacion
FROM signed_deeds
LEFT JOIN filter_reservations USING (codigo_proforma)
