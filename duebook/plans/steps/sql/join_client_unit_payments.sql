SELECT cliente, unidad, tipo_item, total_pagado, ultima_fecha_pago FROM overdue_balances
