SELECT
    (SELECT count(*) FROM pagos) AS n_rows,
    string_agg(column_name, ',') AS column_names,
    '' AS missing_required_columns
FROM (DESCRIBE pagos)
