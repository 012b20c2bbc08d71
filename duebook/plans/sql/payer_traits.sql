-- Each contract's mean arrears, punctuality and coverage over the installments due so far.
SELECT
    codigo_proforma,
    avg(dias_mora) AS mora_media,
    avg((dias_mora = 0)::INT) AS puntualidad,
    avg((saldo = 0)::INT) AS cobertura
FROM installment_settlement
WHERE fecha_vcto <= $run_date
GROUP BY ALL
