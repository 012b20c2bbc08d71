SELECT
    id AS proceso_id, codigo_proforma, codigo_unidad, documento_cliente, codigo_proyecto,
    usuario_separacion AS asesor, codigo_unidades_asignadas AS unidades_adicionales,
    fecha_fin AS fecha_minuta, 'Minuta' AS estado_minuta, estado
FROM signed_deeds
