-- Every export row with the texts that are hashed, their pseudonyms and the item code.
SELECT
    *,
    coalesce(
        nullif(trim(documento_cliente, $white_space), ''),
        trim(concat(nombres_cliente, ' ', apellidos_cliente), $white_space)
    ) AS cliente,
    coalesce(codigo_proforma, '') AS unidad,
    sha256($salt || '|' || cliente)[:24] AS cliente_anon,
    sha256($salt || '|' || unidad)[:24] AS unidad_anon,
    CASE lower(trim(tipo, $white_space))
        WHEN 'estacionamiento' THEN 'EST'
        WHEN 'deposito' THEN 'DEP'
        WHEN 'depósito' THEN 'DEP'
        ELSE 'DEPTO'
    END AS tipo_item
FROM typed_export
