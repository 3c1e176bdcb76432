-- Stage of every loan-month: previous row's DPD within the loan (0 on the first row),
-- stage rules first match wins, and the loan's latest month.
WITH lagged AS (
    SELECT SK_ID_CURR, SK_ID_PREV, MONTHS_BALANCE, SK_DPD,
           LAG(SK_DPD, 1, 0) OVER (PARTITION BY SK_ID_PREV
                                   ORDER BY MONTHS_BALANCE, SK_DPD ASC NULLS FIRST, SK_ID_CURR) AS SK_DPD_PREV_MONTH,
           MAX(MONTHS_BALANCE) OVER (PARTITION BY SK_ID_PREV) AS LATEST_MONTH
    FROM pos_cash_balance
)
SELECT SK_ID_CURR, SK_ID_PREV, MONTHS_BALANCE, SK_DPD, SK_DPD_PREV_MONTH,
       CAST(CASE WHEN SK_DPD > 90 THEN 3
                 WHEN SK_DPD BETWEEN 31 AND 90 THEN 2
                 WHEN SK_DPD - SK_DPD_PREV_MONTH >= 30 THEN 2
                 ELSE 1 END AS INTEGER) AS IFRS9_STAGE,
       LATEST_MONTH
FROM lagged
