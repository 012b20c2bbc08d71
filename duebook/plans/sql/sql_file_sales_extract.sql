-- The sales of the project that the example SQL file selects.
SELECT * FROM sales_base WHERE proyecto = 'Torre Quelvandra'
