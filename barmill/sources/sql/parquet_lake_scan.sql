SELECT * FROM lake_bars WHERE load_date NOT IN (SELECT load_date FROM load_ledger)
