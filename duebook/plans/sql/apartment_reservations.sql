-- Reservations of apartments, in any state.
SELECT *
FROM procesos
WHERE lower(nombre) IN ('separación', 'separacion')
    AND tipo_unidad_principal IN ('departamento flat', 'departamento duplex')
