-- The yearly factor that discounts each financed schedule to its price, by bisection.
WITH RECURSIVE financed AS (
    SELECT
        codigo_proforma, precio,
        sum(monto_programado) AS programado,
        count(*) AS n_cuotas,
        list({monto: monto_programado, plazo: greatest(fecha_vcto - fecha_minuta, 0) / 365})
            AS flujos
    FROM contract_book
    JOIN schedules USING (codigo_proforma)
    GROUP BY codigo_proforma, precio
    HAVING precio > 0 AND programado > precio
),
search AS (
    SELECT *, 1.5::DOUBLE AS factor, 0.25::DOUBLE AS paso FROM financed
    UNION ALL
    SELECT * REPLACE (
        factor + paso * sign(list_sum([f.monto / factor ** f.plazo FOR f IN flujos]) - precio)
            AS factor,
        paso / 2 AS paso
    )
    FROM search
    WHERE paso > 1e-13
)
SELECT
    codigo_proforma, precio, programado, n_cuotas,
    if(list_sum([f.monto / 2 ** f.plazo FOR f IN flujos]) <= precio, factor, NULL) AS factor_anual
FROM search
WHERE paso <= 1e-13
