-- Active signed sales with client, unit, project, reservation, extras and total price.
SELECT
    deed.codigo_proforma,
    deed.codigo_unidad,
    deed.documento_cliente,
    coalesce(project.nombre, unit.nombre_proyecto) AS proyecto,
    deed.usuario_separacion AS asesor,
    buyer.nombres || ' ' || buyer.apellidos AS cliente,
    buyer.medio_captacion,
    unit.nombre AS unidad,
    unit.total_habitaciones AS dorms,
    deed.codigo_unidades_asignadas AS unidades_adicionales,
    reservation.precio_venta AS precio_venta_depa_soles,
    reservation.fecha_inicio AS fecha_separacion,
    deed.fecha_fin AS fecha_minuta,
    'Minuta' AS estado_minuta,
    extras.* EXCLUDE (proceso_id, codigo_proforma),
    CAST(
        coalesce(reservation.precio_venta, 0)
        + coalesce(extras.precio_estacionamiento_proforma, 0)
        + coalesce(extras.precio_deposito_proforma, 0) AS DECIMAL(18, 2)
    ) AS precio_total_venta
FROM signed_deeds AS deed
JOIN sale_extras AS extras ON extras.proceso_id = deed.id
LEFT JOIN apartment_reservations AS reservation
    ON reservation.codigo_proforma = deed.codigo_proforma
LEFT JOIN clientes AS buyer ON buyer.documento = deed.documento_cliente
LEFT JOIN unidades AS unit ON unit.codigo = deed.codigo_unidad
LEFT JOIN proyectos AS project ON project.codigo = deed.codigo_proyecto
WHERE deed.en_cartera
