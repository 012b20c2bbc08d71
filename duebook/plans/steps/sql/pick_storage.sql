SELECT
    *,
    CASE WHEN clase_1 = 'deposito' AND nombre_1 IS NOT NULL THEN nombre_1
        WHEN clase_2 = 'deposito' THEN nombre_2 END AS codigo_deposito_proforma,
    CASE WHEN clase_1 = 'deposito' AND precio_1 IS NOT NULL THEN precio_1
        WHEN clase_2 = 'deposito' THEN precio_2 END AS precio_deposito_proforma
FROM join_extra_units
