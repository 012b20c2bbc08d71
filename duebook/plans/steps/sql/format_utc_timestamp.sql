SELECT fila_id, strftime(make_timestamp(epoch_us(cargado_en)), '%Y-%m-%dT%H:%M:%SZ') AS cargado_en
FROM pagos
