-- Contracts with several client pseudonyms, or with rows that have no identity.
SELECT
    unidad_anon,
    count(DISTINCT cliente_anon) AS n_seudonimos,
    count(*) FILTER (trim(documento_cliente, $white_space) <> '') AS n_por_documento,
    count(*) FILTER (cliente <> '') - n_por_documento AS n_por_nombre,
    count(*) FILTER (cliente = '') AS n_sin_identidad,
    coalesce(sum(monto_programado), 0) AS total_por_cobrar
FROM pseudonymized_export
WHERE estado IN ('pendiente', 'por_cobrar')
GROUP BY unidad_anon
HAVING n_seudonimos > 1 OR n_sin_identidad > 0
