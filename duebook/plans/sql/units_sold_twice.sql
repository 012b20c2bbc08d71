-- Units claimed by several active signed contracts.
WITH claims AS (
    SELECT
        codigo_proforma, fecha_fin,
        list_concat([codigo_unidad], string_split(codigo_unidades_asignadas, ',')) AS codigos,
        trim(unnest(codigos), ' ') AS codigo
    FROM procesos
    WHERE lower(nombre) = 'venta' AND estado = 'Activo'
        AND fecha_fin IS NOT NULL AND codigo_proforma IS NOT NULL
)
SELECT
    codigo AS codigo_unidad,
    count(DISTINCT codigo_proforma) AS n_contratos,
    string_agg(DISTINCT codigo_proforma, ',' ORDER BY codigo_proforma) AS contratos,
    min(fecha_fin) AS primera_minuta,
    max(fecha_fin) AS ultima_minuta
FROM claims
SEMI JOIN unidades USING (codigo)
WHERE codigo <> ''
GROUP BY codigo
HAVING n_contratos > 1
