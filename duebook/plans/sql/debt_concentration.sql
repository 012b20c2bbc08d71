-- Indebted contracts ranked, with cumulative debt and ABC class.
WITH ranked AS (
    SELECT
        codigo_proforma,
        row_number() OVER by_debt AS puesto,
        deuda,
        sum(deuda) OVER by_debt AS deuda_acumulada,
        sum(deuda) OVER () AS toda
    FROM contract_book
    WHERE deuda > 0
    WINDOW by_debt AS (ORDER BY deuda DESC, codigo_proforma)
)
SELECT
    * EXCLUDE (toda),
    deuda_acumulada / toda AS participacion_acumulada,
    CASE
        WHEN deuda_acumulada - deuda < 0.80 * toda THEN 'A'
        WHEN deuda_acumulada - deuda < 0.95 * toda THEN 'B'
        ELSE 'C'
    END AS clase
FROM ranked
