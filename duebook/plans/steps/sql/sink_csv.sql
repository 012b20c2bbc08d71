SELECT * FROM pagos
