SELECT codigo_proforma, tipo_item, codigo_item, total_pagado, n_pagos, fecha_ultimo_pago
FROM sold_items
