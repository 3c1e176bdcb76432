-- Clients whose stage a month's deliveries changed: the merged history is staged anew for every month.
WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', INGESTED_AT AT TIME ZONE 'UTC') AS DATE) AS DELIVERED FROM pos_cash_feed
    UNION ALL SELECT DATE '0001-01-01'
), winners AS (
    SELECT DELIVERED, SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE, SK_DPD
    FROM pos_cash_feed JOIN months ON date_trunc('month', INGESTED_AT AT TIME ZONE 'UTC') <= DELIVERED
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY DELIVERED, SK_ID_PREV, MONTHS_BALANCE
        ORDER BY INGESTED_AT DESC, SK_DPD DESC NULLS LAST, SK_ID_CURR DESC, CNT_INSTALMENT DESC NULLS LAST,
                 CNT_INSTALMENT_FUTURE DESC NULLS LAST, NAME_CONTRACT_STATUS DESC NULLS LAST,
                 SK_DPD_DEF DESC NULLS LAST) = 1
), merged AS (
    SELECT DELIVERED, SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE, SK_DPD FROM (SELECT * FROM pos_cash_balance CROSS JOIN months)
    ANTI JOIN winners USING (DELIVERED, SK_ID_PREV, MONTHS_BALANCE)
    UNION ALL SELECT * FROM winners
), lagged AS (
    SELECT *, LAG(SK_DPD, 1, 0) OVER (PARTITION BY DELIVERED, SK_ID_PREV
                                      ORDER BY MONTHS_BALANCE, SK_DPD ASC NULLS FIRST, SK_ID_CURR) AS PREV,
           MAX(MONTHS_BALANCE) OVER (PARTITION BY DELIVERED, SK_ID_PREV) AS LATEST_MONTH
    FROM merged
), staged AS (
    SELECT DELIVERED, SK_ID_CURR, MAX(CASE WHEN SK_DPD > 90 THEN 3 WHEN SK_DPD BETWEEN 31 AND 90 THEN 2
                                    WHEN SK_DPD - PREV >= 30 THEN 2 ELSE 1 END) AS STAGE
    FROM lagged WHERE MONTHS_BALANCE = LATEST_MONTH GROUP BY DELIVERED, SK_ID_CURR
), compared AS (
    SELECT c.SK_ID_CURR, m.DELIVERED, s.STAGE, LAG(s.STAGE) OVER (PARTITION BY c.SK_ID_CURR ORDER BY m.DELIVERED) AS BEFORE
    FROM (SELECT DISTINCT SK_ID_CURR FROM staged) c CROSS JOIN months m LEFT JOIN staged s USING (SK_ID_CURR, DELIVERED)
)
SELECT SK_ID_CURR, DELIVERED AS DELIVERY_MONTH, BEFORE AS OLD_STAGE, STAGE AS NEW_STAGE
FROM compared WHERE DELIVERED > DATE '0001-01-01' AND BEFORE IS DISTINCT FROM STAGE
