-- Client stages from the history rows up to each month from -12 to 0.
WITH past AS (
    SELECT a.AS_OF, h.SK_ID_CURR, h.SK_ID_PREV, h.MONTHS_BALANCE, h.SK_DPD
    FROM pos_cash_balance h JOIN range(-12, 1) a(AS_OF) ON h.MONTHS_BALANCE <= a.AS_OF
), chained AS (
    SELECT *, LAG(SK_DPD, 1, 0) OVER (PARTITION BY AS_OF, SK_ID_PREV
                                      ORDER BY MONTHS_BALANCE, SK_DPD ASC NULLS FIRST, SK_ID_CURR) AS BEFORE_DPD
    FROM past
), current_rows AS (
    SELECT * FROM chained QUALIFY MONTHS_BALANCE = MAX(MONTHS_BALANCE) OVER (PARTITION BY AS_OF, SK_ID_PREV)
)
SELECT SK_ID_CURR, AS_OF,
       CAST(MAX(CASE WHEN SK_DPD > 90 THEN 3 WHEN SK_DPD > 30 OR SK_DPD - BEFORE_DPD >= 30 THEN 2 ELSE 1 END) AS INTEGER) AS CURRENT_STAGE,
       MAX(SK_DPD) AS MAX_DPD, COUNT(DISTINCT SK_ID_PREV) AS NUM_LOANS
FROM current_rows GROUP BY SK_ID_CURR, AS_OF
