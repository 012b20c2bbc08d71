SELECT codigo_proforma, deuda, pagado, total_venta, avance FROM displayed_debts
