-- Stage transitions between consecutive rows of a loan, counted at the later row's month.
WITH lagged AS (
    SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD, SK_ID_CURR,
           LAG(SK_DPD, 1, 0) OVER w AS PREV,
           ROW_NUMBER() OVER w AS RN
    FROM pos_cash_balance
    WINDOW w AS (PARTITION BY SK_ID_PREV ORDER BY MONTHS_BALANCE, SK_DPD ASC NULLS FIRST, SK_ID_CURR)
), staged AS (
    SELECT *, CASE WHEN SK_DPD > 90 THEN 3 WHEN SK_DPD BETWEEN 31 AND 90 THEN 2
                   WHEN SK_DPD - PREV >= 30 THEN 2 ELSE 1 END AS ST
    FROM lagged
), paired AS (
    SELECT MONTHS_BALANCE, ST,
           LAG(ST) OVER (PARTITION BY SK_ID_PREV ORDER BY MONTHS_BALANCE, SK_DPD ASC NULLS FIRST, SK_ID_CURR) AS FROM_ST
    FROM staged
)
SELECT MONTHS_BALANCE, CAST(FROM_ST AS INTEGER) AS FROM_STAGE, CAST(ST AS INTEGER) AS TO_STAGE,
       CAST(COUNT(*) AS BIGINT) AS TRANSITIONS
FROM paired WHERE FROM_ST IS NOT NULL
GROUP BY MONTHS_BALANCE, FROM_ST, ST
