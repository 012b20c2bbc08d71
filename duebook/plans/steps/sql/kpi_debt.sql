SELECT
    count(*) AS rows_out,
    coalesce(sum(deuda_pendiente), 0) AS deuda_total,
    count(*) FILTER (deuda_pendiente > 0) AS ventas_con_deuda,
    coalesce(max(deuda_pendiente), 0) AS top_deuda_max
FROM contract_debt_report
