-- Contracts grouped by shared documents, from every path between them.
WITH RECURSIVE links AS (
    SELECT DISTINCT codigo_proforma, trim(documento_cliente, $white_space) AS documento
    FROM (
        SELECT codigo_proforma, documento_cliente FROM procesos
        UNION
        SELECT codigo_proforma, documento_cliente FROM pagos
    )
    SEMI JOIN contract_book USING (codigo_proforma)
    WHERE documento <> ''
),
reached AS (
    SELECT codigo_proforma AS origen, codigo_proforma FROM contract_book
    UNION
    SELECT origen, other.codigo_proforma
    FROM reached
    JOIN links AS own USING (codigo_proforma)
    JOIN links AS other USING (documento)
),
documents AS (
    SELECT origen, count(DISTINCT documento) AS n_documentos
    FROM reached
    LEFT JOIN links USING (codigo_proforma)
    GROUP BY origen
)
SELECT origen AS codigo_proforma, min(codigo_proforma) AS grupo, count(*) AS n_contratos,
    n_documentos, sum(deuda) AS deuda_grupo
FROM reached
JOIN contract_book USING (codigo_proforma)
JOIN documents USING (origen)
GROUP BY origen, n_documentos
