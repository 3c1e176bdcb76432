-- History clients with no application.
SELECT SK_ID_CURR, CAST(COUNT(DISTINCT SK_ID_PREV) AS BIGINT) AS LOANS, CAST(COUNT(*) AS BIGINT) AS ROWS,
       MIN(MONTHS_BALANCE) AS FIRST_MONTH, MAX(MONTHS_BALANCE) AS LAST_MONTH
FROM pos_cash_balance
WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application_train)
GROUP BY SK_ID_CURR
