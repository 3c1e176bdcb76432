-- Spells of loans over 90 days past due: a spell's months share the difference of two row numbers.
WITH months AS (
    SELECT SK_ID_PREV, MONTHS_BALANCE, MAX(SK_DPD) AS DPD
    FROM pos_cash_balance WHERE SK_DPD IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY SK_ID_PREV ORDER BY MONTHS_BALANCE)
              - ROW_NUMBER() OVER (PARTITION BY SK_ID_PREV, DPD > 90 ORDER BY MONTHS_BALANCE) AS SPELL
    FROM months
), spells AS (
    SELECT SK_ID_PREV, MIN(MONTHS_BALANCE) AS START_MONTH, MAX(MONTHS_BALANCE) AS END_MONTH, MAX(DPD) AS PEAK_DPD
    FROM numbered WHERE DPD > 90 GROUP BY SK_ID_PREV, SPELL
)
SELECT SK_ID_PREV, CAST(ROW_NUMBER() OVER (PARTITION BY SK_ID_PREV ORDER BY START_MONTH) AS INTEGER) AS EPISODE,
       START_MONTH, END_MONTH, PEAK_DPD,
       (SELECT MIN(m.MONTHS_BALANCE) FROM months m
        WHERE m.SK_ID_PREV = s.SK_ID_PREV AND m.MONTHS_BALANCE > s.END_MONTH) AS CURE_MONTH
FROM spells s
