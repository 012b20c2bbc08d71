-- The contracts in good standing at the cutoff, and whether they then fell over 30 days behind.
SELECT
    codigo_proforma,
    bool_or(dias_mora > 30) FILTER (fecha_vcto BETWEEN $cutoff + 1 AND $cutoff + 90) AS cae_en_mora
FROM installment_settlement
GROUP BY codigo_proforma
HAVING min(fecha_vcto) <= $cutoff
    AND cae_en_mora IS NOT NULL
    AND NOT bool_or(fecha_vcto < $cutoff - 30 AND (fecha_cubierta <= $cutoff) IS NOT TRUE)
