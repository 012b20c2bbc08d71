-- For each link between tables, its rows by the number of targets they match.
WITH links AS (
    SELECT 'procesos.documento_cliente' AS relacion, documento_cliente IS NULL AS nula,
        (SELECT count(*) FROM clientes WHERE documento = documento_cliente) AS n FROM procesos
    UNION ALL
    SELECT 'pagos.documento_cliente', documento_cliente IS NULL,
        (SELECT count(*) FROM clientes WHERE documento = documento_cliente) FROM pagos
    UNION ALL
    SELECT 'procesos.codigo_unidad', codigo_unidad IS NULL,
        (SELECT count(*) FROM unidades WHERE codigo = codigo_unidad) FROM procesos
    UNION ALL
    SELECT 'pagos.codigo_unidad', codigo_unidad IS NULL,
        (SELECT count(*) FROM unidades WHERE codigo = codigo_unidad) FROM pagos
    UNION ALL
    SELECT 'procesos.codigo_proyecto', codigo_proyecto IS NULL,
        (SELECT count(*) FROM proyectos WHERE codigo = codigo_proyecto) FROM procesos
    UNION ALL
    SELECT 'unidades.codigo_proyecto', codigo_proyecto IS NULL,
        (SELECT count(*) FROM proyectos WHERE codigo = codigo_proyecto) FROM unidades
    UNION ALL
    SELECT 'cuotas.unidad_id', unidad_id IS NULL,
        (SELECT count(*) FROM unidades WHERE unidades.id = unidad_id) FROM cuotas
    UNION ALL
    SELECT 'cuotas.cliente_id', cliente_id IS NULL,
        (SELECT count(*) FROM clientes WHERE clientes.id = cliente_id) FROM cuotas
),
relations AS (
    SELECT unnest([
        'procesos.documento_cliente', 'pagos.documento_cliente',
        'procesos.codigo_unidad', 'pagos.codigo_unidad',
        'procesos.codigo_proyecto', 'unidades.codigo_proyecto',
        'cuotas.unidad_id', 'cuotas.cliente_id'
    ]) AS relacion
)
SELECT
    relacion,
    count(n) AS n_filas,
    count(n) FILTER (nula) AS n_nulas,
    count(n) FILTER (n = 0 AND NOT nula) AS n_huerfanas,
    count(n) FILTER (n = 1) AS n_unicas,
    count(n) FILTER (n > 1) AS n_ambiguas,
    sum(greatest(n - 1, 0))::BIGINT AS filas_de_mas
FROM relations
LEFT JOIN links USING (relacion)
GROUP BY relacion
