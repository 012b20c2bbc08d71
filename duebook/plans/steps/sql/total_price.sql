SELECT codigo_proforma, COLUMNS('^precio_') FROM sales_base
