SELECT
    fila_id, pagos.tipo_item AS tipo_item_original, pagos.codigo_item AS codigo_item_original,
    typed_payments.tipo_item, typed_payments.codigo_item
FROM pagos
JOIN typed_payments USING (fila_id)
