-- Each stripped date text of the raw tables that states a real day.
WITH texts AS (
    SELECT trim(fecha_pago, $white_space) AS texto FROM pagos
    UNION
    SELECT trim(fecha_vcto, $white_space) FROM cuotas_export
)
SELECT
    texto,
    CAST(CASE
        WHEN regexp_full_match(texto, '\d\d/\d\d/\d{4}') THEN try_strptime(texto, '%d/%m/%Y')
        WHEN regexp_full_match(texto, '(?s)\d{4}-\d\d-\d\d([ T].*)?')
            THEN try_strptime(texto[:10], '%Y-%m-%d')
    END AS DATE) AS fecha
FROM texts
WHERE fecha >= DATE '0001-01-01'
