SELECT codigo_proforma, tipo, tipo_item FROM pseudonymized_export
