SELECT proceso_id, codigo_proforma, codigo_proyecto, nombre AS nombre_oficial
FROM join_main_unit
LEFT JOIN proyectos ON codigo = codigo_proyecto
