SELECT id, sha256(concat($salt, '|', documento))[:24] AS documento_anon FROM clientes
