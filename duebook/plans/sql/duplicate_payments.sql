-- Every entry of a payment but the first one loaded.
SELECT
    fila_id,
    first_value(fila_id) OVER entries AS original_id,
    codigo_proforma, referencia, monto_pagado, fecha_pago,
    count(*) OVER entries AS n_entradas,
    dia_carga - first_value(dia_carga) OVER entries AS dias_despues
FROM loaded_payments
WHERE codigo_proforma IS NOT NULL AND referencia IS NOT NULL AND monto_pagado IS NOT NULL
WINDOW entries AS (
    PARTITION BY codigo_proforma, referencia, monto_pagado, fecha_pago
    ORDER BY cargado_en, fila_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY fila_id <> original_id
