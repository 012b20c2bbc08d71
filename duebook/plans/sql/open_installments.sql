-- Warehouse installments that are still to be collected.
SELECT * FROM cuotas WHERE estado IN ('pendiente', 'por_cobrar')
