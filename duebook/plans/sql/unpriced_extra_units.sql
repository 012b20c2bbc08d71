-- Listed extras that add nothing to a sale's price, with the reason.
WITH pieces AS (
    SELECT
        id AS proceso_id, codigo_proforma, codigo_1,
        [trim(piece, ' ') FOR piece IN string_split(codigo_unidades_asignadas, ',')] AS codigos,
        generate_subscripts(codigos, 1) AS posicion,
        unnest(codigos) AS codigo
    FROM signed_deeds
    WHERE en_cartera
),
listings AS (
    SELECT * FROM unit_kinds QUALIFY id = min(id) OVER (PARTITION BY codigo)
)
SELECT
    proceso_id, posicion, pieces.codigo_proforma, pieces.codigo,
    CASE
        WHEN unit.id IS NULL THEN 'desconocida'
        WHEN list_position(codigos, pieces.codigo) < posicion THEN 'repetida'
        WHEN unit.clase IS NULL THEN 'otro_tipo'
        WHEN posicion > 2 THEN 'fuera_de_cupo'
        WHEN posicion = 2 AND leader.clase = unit.clase AND leader.precio_venta IS NOT NULL
            THEN 'segunda_del_tipo'
        WHEN unit.precio_venta IS NULL THEN 'sin_precio'
    END AS motivo,
    unit.precio_venta
FROM pieces
LEFT JOIN listings AS unit ON unit.codigo = pieces.codigo
LEFT JOIN listings AS leader ON leader.codigo = pieces.codigo_1
WHERE pieces.codigo <> '' AND motivo IS NOT NULL
