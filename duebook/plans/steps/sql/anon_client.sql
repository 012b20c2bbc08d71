SELECT cliente_anon, count(*) AS n_filas FROM pseudonymized_export GROUP BY ALL
