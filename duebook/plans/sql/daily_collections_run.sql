-- The day's snapshot: the contract report under the run date.
SELECT *, $run_date AS snapshot_date FROM contract_debt_report
