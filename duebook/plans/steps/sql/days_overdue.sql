SELECT cliente, unidad, tipo_item, fecha_vencimiento, dias_mora FROM overdue_balances
