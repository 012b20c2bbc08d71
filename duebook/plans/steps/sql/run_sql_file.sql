SELECT * FROM sql_file_sales_extract
