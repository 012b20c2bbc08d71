-- Reservations that became active deeds, per project and month.
WITH first_reservations AS (
    SELECT *
    FROM apartment_reservations
    WHERE codigo_proforma IS NOT NULL AND fecha_inicio IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY codigo_proforma ORDER BY fecha_inicio, id) = 1
),
first_deeds AS (
    SELECT codigo_proforma, min(fecha_fin) AS fecha_minuta
    FROM signed_deeds
    WHERE estado = 'Activo'
    GROUP BY ALL
)
SELECT
    codigo_proyecto,
    date_trunc('month', fecha_inicio)::DATE AS mes,
    count(*) AS n_reservas,
    count(fecha_minuta) AS n_minutas,
    n_minutas / n_reservas AS conversion,
    median(fecha_minuta - fecha_inicio) AS mediana_dias
FROM first_reservations
LEFT JOIN first_deeds USING (codigo_proforma)
GROUP BY codigo_proyecto, mes
