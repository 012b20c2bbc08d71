SELECT documento AS documento_cliente, nombres || ' ' || apellidos AS cliente FROM clientes
