-- Loans of each cohort that were over 90 days past due at a month on book or before.
WITH loans AS (
    SELECT SK_ID_PREV, MIN(MONTHS_BALANCE) AS COHORT, MAX(MONTHS_BALANCE) AS LAST_MONTH,
           MIN(MONTHS_BALANCE) FILTER (SK_DPD > 90) AS FIRST_DEFAULT
    FROM pos_cash_balance GROUP BY SK_ID_PREV
), grid AS (
    SELECT COHORT, UNNEST(range(0, MAX(LAST_MONTH) - COHORT + 1)) AS MOB FROM loans GROUP BY COHORT
)
SELECT g.COHORT, g.MOB, COUNT(*) AS COHORT_LOANS,
       COUNT(*) FILTER (l.FIRST_DEFAULT <= g.COHORT + g.MOB) AS CUM_DEFAULTS,
       100.0::DOUBLE * COUNT(*) FILTER (l.FIRST_DEFAULT <= g.COHORT + g.MOB) / COUNT(*) AS CUM_DEFAULT_RATE_PCT
FROM grid g JOIN loans l USING (COHORT) GROUP BY g.COHORT, g.MOB
