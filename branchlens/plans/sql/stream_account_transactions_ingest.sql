-- stream_account_transactions_ingest: reference result in DuckDB SQL over the bank tables.
SELECT DISTINCT * FROM account_transactions
