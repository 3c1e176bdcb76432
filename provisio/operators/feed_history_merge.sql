-- History with every feed (loan, month) replaced by its newest delivery.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY SK_ID_PREV, MONTHS_BALANCE
        ORDER BY INGESTED_AT DESC, SK_DPD DESC NULLS LAST, SK_ID_CURR DESC, CNT_INSTALMENT DESC NULLS LAST,
                 CNT_INSTALMENT_FUTURE DESC NULLS LAST, NAME_CONTRACT_STATUS DESC NULLS LAST,
                 SK_DPD_DEF DESC NULLS LAST) AS RN
    FROM pos_cash_feed
), winners AS (
    SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE, CNT_INSTALMENT, CNT_INSTALMENT_FUTURE,
           NAME_CONTRACT_STATUS, SK_DPD, SK_DPD_DEF
    FROM ranked WHERE RN = 1
)
SELECT h.SK_ID_PREV, h.SK_ID_CURR, h.MONTHS_BALANCE,
       CASE WHEN isnan(h.CNT_INSTALMENT) THEN NULL ELSE h.CNT_INSTALMENT END AS CNT_INSTALMENT,
       CASE WHEN isnan(h.CNT_INSTALMENT_FUTURE) THEN NULL ELSE h.CNT_INSTALMENT_FUTURE END AS CNT_INSTALMENT_FUTURE,
       h.NAME_CONTRACT_STATUS, h.SK_DPD, h.SK_DPD_DEF
FROM pos_cash_balance h
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.SK_ID_PREV = h.SK_ID_PREV AND w.MONTHS_BALANCE = h.MONTHS_BALANCE)
UNION ALL
SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE,
       CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END,
       CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END,
       NAME_CONTRACT_STATUS, SK_DPD, SK_DPD_DEF
FROM winners
