-- Loans per month and stage, and those with a row over 90 days past due in the twelve months after.
WITH chained AS (
    SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD,
           LAG(SK_DPD, 1, 0) OVER (PARTITION BY SK_ID_PREV
                                   ORDER BY MONTHS_BALANCE, SK_DPD ASC NULLS FIRST, SK_ID_CURR) AS BEFORE_DPD
    FROM pos_cash_balance
), loan_months AS (
    SELECT SK_ID_PREV, MONTHS_BALANCE,
           MAX(CASE WHEN SK_DPD > 90 THEN 3 WHEN SK_DPD > 30 OR SK_DPD - BEFORE_DPD >= 30 THEN 2 ELSE 1 END) AS STAGE
    FROM chained WHERE MONTHS_BALANCE <= -12 GROUP BY ALL
), marked AS (
    SELECT *, EXISTS (SELECT 1 FROM pos_cash_balance d
                      WHERE d.SK_ID_PREV = m.SK_ID_PREV AND d.SK_DPD > 90
                        AND d.MONTHS_BALANCE > m.MONTHS_BALANCE AND d.MONTHS_BALANCE <= m.MONTHS_BALANCE + 12) AS BAD
    FROM loan_months m
)
SELECT MONTHS_BALANCE, CAST(STAGE AS INTEGER) AS IFRS9_STAGE, COUNT(*) AS LOANS, COUNT(*) FILTER (BAD) AS DEFAULTED,
       100.0::DOUBLE * COUNT(*) FILTER (BAD) / COUNT(*) AS DEFAULT_RATE_PCT
FROM marked GROUP BY MONTHS_BALANCE, STAGE
