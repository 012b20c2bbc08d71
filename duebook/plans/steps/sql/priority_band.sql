SELECT codigo_proforma, deuda_pendiente, prioridad FROM contract_debt_report
