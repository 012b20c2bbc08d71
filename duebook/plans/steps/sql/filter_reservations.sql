SELECT codigo_proforma, precio_venta AS precio_venta_depa_soles, fecha_inicio AS fecha_separacion
FROM apartment_reservations
