SELECT puesto, codigo_proforma, deuda_pendiente FROM displayed_debts WHERE puesto <= 10
