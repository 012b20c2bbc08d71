SELECT codigo_proforma, total_pagado, n_pagos, fecha_ultimo_pago FROM contract_debt_report
