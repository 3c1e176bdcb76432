-- Loans, rows and highest DPD per month and stage.
WITH lagged AS (
    SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD,
           LAG(SK_DPD, 1, 0) OVER (PARTITION BY SK_ID_PREV
                                   ORDER BY MONTHS_BALANCE, SK_DPD ASC NULLS FIRST, SK_ID_CURR) AS PREV
    FROM pos_cash_balance
), staged AS (
    SELECT *, CASE WHEN SK_DPD > 90 THEN 3 WHEN SK_DPD BETWEEN 31 AND 90 THEN 2
                   WHEN SK_DPD - PREV >= 30 THEN 2 ELSE 1 END AS IFRS9_STAGE
    FROM lagged
)
SELECT MONTHS_BALANCE, CAST(IFRS9_STAGE AS INTEGER) AS IFRS9_STAGE,
       CAST(COUNT(DISTINCT SK_ID_PREV) AS BIGINT) AS LOANS, CAST(COUNT(*) AS BIGINT) AS ROWS,
       MAX(SK_DPD) AS MAX_DPD
FROM staged GROUP BY MONTHS_BALANCE, IFRS9_STAGE
