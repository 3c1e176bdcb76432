-- Client stages on the history after the feed is merged in.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY SK_ID_PREV, MONTHS_BALANCE
        ORDER BY INGESTED_AT DESC, SK_DPD DESC NULLS LAST, SK_ID_CURR DESC, CNT_INSTALMENT DESC NULLS LAST,
                 CNT_INSTALMENT_FUTURE DESC NULLS LAST, NAME_CONTRACT_STATUS DESC NULLS LAST,
                 SK_DPD_DEF DESC NULLS LAST) AS RN
    FROM pos_cash_feed
), winners AS (SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE, SK_DPD FROM ranked WHERE RN = 1),
merged AS (
    SELECT h.SK_ID_PREV, h.SK_ID_CURR, h.MONTHS_BALANCE, h.SK_DPD FROM pos_cash_balance h
    WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.SK_ID_PREV = h.SK_ID_PREV AND w.MONTHS_BALANCE = h.MONTHS_BALANCE)
    UNION ALL SELECT * FROM winners
), lagged AS (
    SELECT SK_ID_CURR, SK_ID_PREV, MONTHS_BALANCE, SK_DPD,
           LAG(SK_DPD, 1, 0) OVER (PARTITION BY SK_ID_PREV
                                   ORDER BY MONTHS_BALANCE, SK_DPD ASC NULLS FIRST, SK_ID_CURR) AS PREV,
           MAX(MONTHS_BALANCE) OVER (PARTITION BY SK_ID_PREV) AS LATEST_MONTH
    FROM merged
), staged AS (
    SELECT *, CASE WHEN SK_DPD > 90 THEN 3 WHEN SK_DPD BETWEEN 31 AND 90 THEN 2
                   WHEN SK_DPD - PREV >= 30 THEN 2 ELSE 1 END AS IFRS9_STAGE
    FROM lagged
)
SELECT SK_ID_CURR, CAST(MAX(IFRS9_STAGE) AS INTEGER) AS CURRENT_STAGE, MAX(SK_DPD) AS MAX_DPD,
       CAST(COUNT(DISTINCT SK_ID_PREV) AS BIGINT) AS NUM_LOANS
FROM staged WHERE MONTHS_BALANCE = LATEST_MONTH
GROUP BY SK_ID_CURR
