-- The old and new pseudonym of every client and contract in the export.
SELECT
    clase,
    sha256($salt || '|' || valor)[:24] AS anon_anterior,
    sha256($next_salt || '|' || valor)[:24] AS anon_nuevo,
    count(*) AS n_filas
FROM (
    SELECT unnest(['cliente', 'unidad']) AS clase, unnest([cliente, unidad]) AS valor
    FROM pseudonymized_export
)
GROUP BY clase, valor
