-- Typed payments with the UTC day on which they were loaded.
SELECT *, CAST(make_timestamp(epoch_us(cargado_en)) AS DATE) AS dia_carga
FROM typed_payments
