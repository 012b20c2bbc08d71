SELECT cliente, unidad, tipo_item, total_por_cobrar, total_pagado, saldo_pendiente
FROM overdue_balances
