SELECT
    proceso_id, deed.codigo_proforma, unidades_adicionales,
    one.clase AS clase_1, one.nombre AS nombre_1, one.precio_venta AS precio_1,
    two.clase AS clase_2, two.nombre AS nombre_2, two.precio_venta AS precio_2
FROM split_extra_codes AS deed
LEFT JOIN unit_kinds AS one ON one.codigo = codigo_1
LEFT JOIN unit_kinds AS two ON two.codigo = codigo_2
