SELECT
    *,
    CASE WHEN clase_1 = 'estacionamiento' AND nombre_1 IS NOT NULL THEN nombre_1
        WHEN clase_2 = 'estacionamiento' THEN nombre_2 END AS codigo_estacionamiento_proforma,
    CASE WHEN clase_1 = 'estacionamiento' AND precio_1 IS NOT NULL THEN precio_1
        WHEN clase_2 = 'estacionamiento' THEN precio_2 END AS precio_estacionamiento_proforma
FROM join_extra_units
