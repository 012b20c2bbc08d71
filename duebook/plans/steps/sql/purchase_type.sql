SELECT
    proceso_id, codigo_proforma, clase_1, clase_2,
    CASE
        WHEN 'estacionamiento' IN (clase_1, clase_2) AND 'deposito' IN (clase_1, clase_2)
            THEN 'depa + estacionamiento + deposito'
        WHEN 'estacionamiento' IN (clase_1, clase_2) THEN 'depa + estacionamiento'
        WHEN 'deposito' IN (clase_1, clase_2) THEN 'depa + deposito'
        ELSE 'departamento solo'
    END AS tipo_compra
FROM join_extra_units
