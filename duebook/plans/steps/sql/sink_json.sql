SELECT * FROM kpi_receivables
