-- Debt by project, agent and deed month, with subtotals.
SELECT
    3 - grouping(proyecto) - grouping(asesor) - grouping(mes) AS nivel,
    proyecto, asesor, mes,
    count(*) AS n_ventas,
    count(*) FILTER (deuda_pendiente > 0) AS ventas_con_deuda,
    count(DISTINCT documento_cliente) AS n_clientes,
    sum(precio_total_venta) AS precio_total,
    sum(total_pagado) AS total_pagado,
    sum(deuda_pendiente) AS deuda_total,
    sum(if(prioridad = 'baja', deuda_pendiente, 0)) AS deuda_baja,
    sum(if(prioridad = 'media', deuda_pendiente, 0)) AS deuda_media,
    sum(if(prioridad = 'alta', deuda_pendiente, 0)) AS deuda_alta,
    coalesce(sum(total_pagado) / nullif(precio_total, 0), 0) AS avance
FROM (SELECT *, date_trunc('month', fecha_minuta)::DATE AS mes FROM contract_debt_report)
GROUP BY ROLLUP (proyecto, asesor, mes)
HAVING n_ventas > 0
