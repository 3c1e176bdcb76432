-- Rows and columns of each input and the observed default rate.
SELECT 'application_train' AS TABLE_NAME, CAST(COUNT(*) AS BIGINT) AS ROWS, CAST(30 AS INTEGER) AS COLUMNS,
       AVG(TARGET) AS DEFAULT_RATE FROM application_train
UNION ALL
SELECT 'pos_cash_balance', CAST(COUNT(*) AS BIGINT), CAST(8 AS INTEGER), CAST(NULL AS DOUBLE) FROM pos_cash_balance
