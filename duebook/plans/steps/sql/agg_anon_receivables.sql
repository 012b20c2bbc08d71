SELECT * FROM shared_receivables
