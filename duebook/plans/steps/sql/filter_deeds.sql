SELECT id AS proceso_id, codigo_proforma, estado, fecha_fin AS fecha_minuta FROM signed_deeds
