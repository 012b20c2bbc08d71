SELECT id AS proceso_id, codigo_proforma, fecha_fin AS fecha_minuta
FROM signed_deeds
WHERE en_cartera
