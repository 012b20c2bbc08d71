-- Payments of at least 50 times their contract's median.
SELECT
    fila_id, codigo_proforma, monto_pagado,
    count(*) OVER contract AS n_pagos,
    quantile_disc(monto_pagado, 0.5) OVER contract AS mediana,
    monto_pagado / mediana AS veces
FROM pagos
WHERE monto_pagado > 0 AND trim(codigo_proforma, $white_space) <> ''
WINDOW contract AS (PARTITION BY codigo_proforma)
QUALIFY n_pagos >= 5 AND monto_pagado >= 50 * mediana
