-- Each contract's overdue amount, and what falls due in the next seven days.
SELECT
    codigo_proforma,
    count(*) FILTER (fecha_vcto < $run_date) AS n_vencidas,
    sum(if(fecha_vcto < $run_date, saldo, 0)) AS vencido,
    max(dias_mora) AS dias_mora,
    sum(saldo) - vencido AS por_vencer,
    min(fecha_vcto) FILTER (fecha_vcto >= $run_date) AS proximo_vcto,
    ['vigente', '1-30', '31-60', '61-90', '91+'][least(1 + (max(dias_mora) + 29) // 30, 5)] AS tramo
FROM installment_settlement
WHERE fecha_cubierta IS NULL AND fecha_vcto <= $run_date + 7
GROUP BY codigo_proforma
