-- Current stage per client over each loan's last observed month.
WITH lagged AS (
    SELECT SK_ID_CURR, SK_ID_PREV, MONTHS_BALANCE, SK_DPD,
           LAG(SK_DPD, 1, 0) OVER (PARTITION BY SK_ID_PREV
                                   ORDER BY MONTHS_BALANCE, SK_DPD ASC NULLS FIRST, SK_ID_CURR) AS PREV,
           MAX(MONTHS_BALANCE) OVER (PARTITION BY SK_ID_PREV) AS LATEST_MONTH
    FROM pos_cash_balance
), staged AS (
    SELECT *, CASE WHEN SK_DPD > 90 THEN 3 WHEN SK_DPD BETWEEN 31 AND 90 THEN 2
                   WHEN SK_DPD - PREV >= 30 THEN 2 ELSE 1 END AS IFRS9_STAGE
    FROM lagged
)
SELECT SK_ID_CURR, CAST(MAX(IFRS9_STAGE) AS INTEGER) AS CURRENT_STAGE, MAX(SK_DPD) AS MAX_DPD,
       CAST(COUNT(DISTINCT SK_ID_PREV) AS BIGINT) AS NUM_LOANS
FROM staged WHERE MONTHS_BALANCE = LATEST_MONTH
GROUP BY SK_ID_CURR
