-- The parking space, storage room and purchase type of each deed.
WITH matched AS (
    SELECT
        deed.id,
        deed.codigo_proforma,
        [unit FOR unit IN [one, two] IF unit.clase = 'estacionamiento'] AS parking,
        [unit FOR unit IN [one, two] IF unit.clase = 'deposito'] AS storage
    FROM signed_deeds AS deed
    LEFT JOIN unit_kinds AS one ON one.codigo = deed.codigo_1
    LEFT JOIN unit_kinds AS two ON two.codigo = deed.codigo_2
)
SELECT
    id AS proceso_id,
    codigo_proforma,
    coalesce(parking[1].nombre, parking[2].nombre) AS codigo_estacionamiento_proforma,
    coalesce(parking[1].precio_venta, parking[2].precio_venta) AS precio_estacionamiento_proforma,
    coalesce(storage[1].nombre, storage[2].nombre) AS codigo_deposito_proforma,
    coalesce(storage[1].precio_venta, storage[2].precio_venta) AS precio_deposito_proforma,
    CASE
        WHEN len(parking) > 0 AND len(storage) > 0
            THEN 'depa + estacionamiento + deposito'
        WHEN len(parking) > 0 THEN 'depa + estacionamiento'
        WHEN len(storage) > 0 THEN 'depa + deposito'
        ELSE 'departamento solo'
    END AS tipo_compra
FROM matched
