SELECT * FROM join_contract_payments WHERE n_pagos = 0
