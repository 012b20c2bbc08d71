SELECT * FROM sales_base ORDER BY fecha_minuta, codigo_proforma
