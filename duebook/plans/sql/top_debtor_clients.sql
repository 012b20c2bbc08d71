-- The ten clients with the most debt.
SELECT
    row_number() OVER (ORDER BY sum(deuda) DESC, documento_cliente) AS puesto,
    documento_cliente,
    sum(deuda) AS deuda_total,
    count(*) AS n_contratos,
    count(DISTINCT proyecto) AS n_proyectos,
    max(deuda) AS deuda_max,
    sum(deuda) / (SELECT sum(deuda) FROM contract_book) AS participacion
FROM contract_book
WHERE deuda > 0 AND trim(documento_cliente, $white_space) <> ''
GROUP BY documento_cliente
QUALIFY puesto <= 10
