SELECT * FROM open_installments
