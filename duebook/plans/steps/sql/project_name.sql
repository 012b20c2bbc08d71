SELECT
    proceso_id, codigo_proforma, nombre AS nombre_oficial, nombre_proyecto,
    coalesce(nombre, nombre_proyecto) AS proyecto
FROM join_main_unit
LEFT JOIN proyectos ON codigo = codigo_proyecto
