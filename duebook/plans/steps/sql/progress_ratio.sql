SELECT codigo_proforma, precio_total_venta, total_pagado, avance_pct FROM contract_debt_report
