SELECT
    codigo_unidad, deed.codigo_proyecto, deed.id AS proceso_id, deed.codigo_proforma,
    unidades.nombre AS unidad, total_habitaciones AS dorms, nombre_proyecto
FROM signed_deeds AS deed
LEFT JOIN unidades ON codigo = codigo_unidad
