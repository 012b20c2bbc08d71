SELECT id, codigo, tipo_unidad, clase FROM unit_kinds
