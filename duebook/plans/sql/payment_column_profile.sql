-- Nulls, blanks, padding, distinct values and greatest length of each column of the sheet.
WITH names AS (
    SELECT unnest([
        'codigo_proforma', 'documento_cliente', 'codigo_unidad', 'tipo_item', 'codigo_item',
        'fecha_pago', 'monto_pagado', 'moneda', 'metodo_pago', 'referencia', 'observaciones'
    ]) AS columna
),
cells AS (
    SELECT *, trim(valor, $white_space) AS limpio
    FROM (SELECT COLUMNS(* EXCLUDE (cargado_en))::VARCHAR FROM pagos)
    UNPIVOT INCLUDE NULLS (valor FOR columna IN (COLUMNS(* EXCLUDE (fila_id))))
)
SELECT
    columna,
    count(fila_id) AS n_filas,
    count(fila_id) - count(valor) AS n_nulos,
    count(*) FILTER (limpio = '') AS n_blancos,
    count(*) FILTER (limpio <> '' AND limpio <> valor) AS n_con_bordes,
    count(DISTINCT valor) AS n_distintos,
    max(length(valor)) FILTER (columna <> 'monto_pagado') AS largo_max
FROM names
LEFT JOIN cells USING (columna)
GROUP BY columna
