-- The sales extract of a single project. Copy this file as the start of your own sales source;
-- it may read procesos, clientes, unidades and proyectos.
WITH apartment_steps AS (
    SELECT *, lower(nombre) AS step
    FROM procesos
    WHERE tipo_unidad_principal IN ('departamento flat', 'departamento duplex')
),

kinds AS (
    SELECT
        codigo,
        nombre,
        precio_venta,
        lower(tipo_unidad) IN (
            'estacionamiento simple',
            'estacionamiento doble',
            'estacionamiento con depósito',
            'estacionamiento con deposito'
        ) AS is_parking,
        lower(tipo_unidad) IN ('depósito', 'deposito') AS is_storage
    FROM unidades
),

-- Each unit offers its name and price under its own kind only.
extras AS (
    SELECT
        codigo,
        CASE WHEN is_parking THEN nombre END AS parking_name,
        CASE WHEN is_parking THEN precio_venta END AS parking_price,
        is_parking,
        CASE WHEN is_storage THEN nombre END AS storage_name,
        CASE WHEN is_storage THEN precio_venta END AS storage_price,
        is_storage
    FROM kinds
),

sales AS (
    SELECT
        deed.codigo_proforma,
        deed.codigo_unidad,
        deed.documento_cliente,
        coalesce(project.nombre, apartment.nombre_proyecto) AS proyecto,
        deed.usuario_separacion AS asesor,
        buyer.nombres || ' ' || buyer.apellidos AS cliente,
        buyer.medio_captacion,
        apartment.nombre AS unidad,
        apartment.total_habitaciones AS dorms,
        deed.codigo_unidades_asignadas AS unidades_adicionales,
        reservation.precio_venta AS precio_venta_depa_soles,
        reservation.fecha_inicio AS fecha_separacion,
        deed.fecha_fin AS fecha_minuta,
        'Minuta' AS estado_minuta,
        coalesce(slot1.parking_name, slot2.parking_name) AS codigo_estacionamiento_proforma,
        coalesce(slot1.parking_price, slot2.parking_price) AS precio_estacionamiento_proforma,
        coalesce(slot1.storage_name, slot2.storage_name) AS codigo_deposito_proforma,
        coalesce(slot1.storage_price, slot2.storage_price) AS precio_deposito_proforma,
        CASE
            WHEN (slot1.is_parking OR slot2.is_parking) AND (slot1.is_storage OR slot2.is_storage)
                THEN 'depa + estacionamiento + deposito'
            WHEN (slot1.is_parking OR slot2.is_parking) THEN 'depa + estacionamiento'
            WHEN (slot1.is_storage OR slot2.is_storage) THEN 'depa + deposito'
            ELSE 'departamento solo'
        END AS tipo_compra
    FROM apartment_steps AS deed
    LEFT JOIN unidades AS apartment ON apartment.codigo = deed.codigo_unidad
    LEFT JOIN proyectos AS project ON project.codigo = deed.codigo_proyecto
    LEFT JOIN clientes AS buyer ON buyer.documento = deed.documento_cliente
    LEFT JOIN apartment_steps AS reservation
        ON reservation.codigo_proforma = deed.codigo_proforma
        AND reservation.step IN ('separación', 'separacion')
    LEFT JOIN extras AS slot1
        ON slot1.codigo = nullif(trim(split_part(deed.codigo_unidades_asignadas, ',', 1)), '')
    LEFT JOIN extras AS slot2
        ON slot2.codigo = nullif(trim(split_part(deed.codigo_unidades_asignadas, ',', 2)), '')
    WHERE deed.step = 'venta' AND deed.estado = 'Activo' AND deed.fecha_fin >= DATE '2022-01-01'
)

SELECT
    *,
    CAST(
        coalesce(precio_venta_depa_soles, 0)
        + coalesce(precio_estacionamiento_proforma, 0)
        + coalesce(precio_deposito_proforma, 0) AS DECIMAL(18, 2)
    ) AS precio_total_venta
FROM sales
WHERE proyecto = 'Torre Quelvandra';
