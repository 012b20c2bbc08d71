SELECT codigo_proforma, precio_total_venta, total_pagado, deuda_pendiente FROM contract_debt_report
