-- Signed apartment sales in any state, with the first two codes on their lists of extras.
SELECT
    *,
    nullif(trim(string_split(codigo_unidades_asignadas, ',')[1], ' '), '') AS codigo_1,
    nullif(trim(string_split(codigo_unidades_asignadas, ',')[2], ' '), '') AS codigo_2,
    estado = 'Activo' AND year(fecha_fin) >= 2022 AS en_cartera
FROM procesos
WHERE lower(nombre) = 'venta'
    AND tipo_unidad_principal IN ('departamento flat', 'departamento duplex')
    AND fecha_fin IS NOT NULL
