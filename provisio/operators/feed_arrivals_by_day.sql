-- Feed deliveries per UTC day.
SELECT CAST(date_trunc('day', INGESTED_AT AT TIME ZONE 'UTC') AS DATE) AS DAY,
       CAST(COUNT(*) AS BIGINT) AS ROWS, CAST(COUNT(DISTINCT SK_ID_PREV) AS BIGINT) AS LOANS,
       CAST(COUNT(*) FILTER (WHERE MONTHS_BALANCE = 0) AS BIGINT) AS NEW_MONTH_ROWS,
       CAST(COUNT(*) FILTER (WHERE SK_DPD > 90) AS BIGINT) AS ARREARS_90_ROWS
FROM pos_cash_feed GROUP BY 1
