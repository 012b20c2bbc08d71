SELECT
    documento_cliente, deed.id AS proceso_id, codigo_proforma,
    nombres || ' ' || apellidos AS cliente, medio_captacion
FROM signed_deeds AS deed
LEFT JOIN clientes ON documento = documento_cliente
