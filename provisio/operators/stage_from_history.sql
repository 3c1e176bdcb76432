-- Each application's current stage from history, 1 without history.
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
), clients AS (
    SELECT SK_ID_CURR, MAX(IFRS9_STAGE) AS CURRENT_STAGE FROM staged
    WHERE MONTHS_BALANCE = LATEST_MONTH GROUP BY SK_ID_CURR
)
SELECT a.SK_ID_CURR, CAST(COALESCE(c.CURRENT_STAGE, 1) AS INTEGER) AS CURRENT_STAGE,
       c.SK_ID_CURR IS NOT NULL AS HAS_HISTORY
FROM application_train a LEFT JOIN clients c ON a.SK_ID_CURR = c.SK_ID_CURR
