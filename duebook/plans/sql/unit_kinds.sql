-- Every unit, with whether it is a parking space or a storage room.
SELECT
    *,
    CASE
        WHEN lower(tipo_unidad) IN (
            'estacionamiento simple',
            'estacionamiento doble',
            'estacionamiento con depósito',
            'estacionamiento con deposito'
        ) THEN 'estacionamiento'
        WHEN lower(tipo_unidad) IN ('depósito', 'deposito') THEN 'deposito'
    END AS clase
FROM unidades
