SELECT
    count(*) AS "rows",
    count(DISTINCT cliente_anon) AS clientes_unicos,
    coalesce(sum(total_por_cobrar), 0) AS total_por_cobrar,
    max(fecha_vencimiento) AS fecha_max_vcto
FROM shared_receivables
