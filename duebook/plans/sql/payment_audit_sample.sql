-- The payments on which a point falls, with points at 250,000 and every 500,000 after.
WITH running AS (
    SELECT fila_id, codigo_proforma, referencia, monto_pagado,
        sum(monto_pagado) OVER (ORDER BY fila_id) AS acumulado
    FROM pagos
    WHERE monto_pagado > 0
),
passed AS (
    SELECT *, if(acumulado < 250000, 0, 1 + floor(acumulado - 250000)::BIGINT // 500000) AS puntos
    FROM running
)
SELECT * EXCLUDE (puntos), puntos - lag(puntos, 1, 0) OVER (ORDER BY fila_id) AS n_puntos
FROM passed
QUALIFY n_puntos > 0
