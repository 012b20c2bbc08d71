SELECT
    id AS proceso_id, codigo_proforma, codigo_unidades_asignadas AS unidades_adicionales,
    codigo_1, codigo_2
FROM signed_deeds
