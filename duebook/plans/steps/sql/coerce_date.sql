SELECT fila_id, fecha_pago, fecha
FROM pagos
LEFT JOIN stated_dates ON texto = trim(fecha_pago, $white_space)
