SELECT *, $run_date AS snapshot_date FROM contract_debt_report
