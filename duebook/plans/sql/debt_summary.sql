-- The ten largest debts, each with the totals of the whole report.
SELECT
    * EXCLUDE (deuda_pendiente),
    format('{:,.2f}', (sum(deuda_pendiente) OVER ())::DOUBLE) AS deuda_total,
    count(*) FILTER (deuda_pendiente > 0) OVER () AS ventas_con_deuda
FROM displayed_debts
QUALIFY puesto <= 10
