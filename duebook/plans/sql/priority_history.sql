-- Each contract's runs of days with one priority, from its debt on every day it can change.
WITH loads AS (
    SELECT codigo_proforma, dia_carga, sum(monto_pagado) AS monto
    FROM loaded_payments
    WHERE nivel = 'contrato'
    GROUP BY ALL
),
days AS (
    SELECT codigo_proforma, dia_carga AS dia FROM loads
    UNION
    SELECT codigo_proforma, fecha_minuta FROM contract_book
),
debts AS (
    SELECT
        codigo_proforma, dia,
        greatest(precio - coalesce(sum(monto) FILTER (dia_carga <= dia), 0), 0) AS debe,
        CASE WHEN debe > 20000 THEN 'alta' WHEN debe > 5000 THEN 'media'
            WHEN debe > 0 THEN 'baja' ELSE 'sin_deuda' END AS prioridad
    FROM days
    JOIN contract_book USING (codigo_proforma)
    LEFT JOIN loads USING (codigo_proforma)
    WHERE dia BETWEEN fecha_minuta AND $run_date
    GROUP BY codigo_proforma, dia, precio
),
changes AS (
    SELECT *, lag(prioridad) OVER (PARTITION BY codigo_proforma ORDER BY dia) AS prioridad_anterior
    FROM debts
    QUALIFY prioridad_anterior IS DISTINCT FROM prioridad
)
SELECT
    codigo_proforma,
    dia AS desde,
    lead(dia) OVER (PARTITION BY codigo_proforma ORDER BY dia) - 1 AS hasta,
    prioridad, prioridad_anterior,
    debe AS deuda_inicial
FROM changes
