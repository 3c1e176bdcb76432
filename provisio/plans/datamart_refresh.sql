-- Row counts of the four published datamart views.
SELECT 'v_ifrs9_staging' AS VIEW_NAME, CAST(COUNT(*) AS BIGINT) AS ROW_COUNT FROM pos_cash_balance
UNION ALL
SELECT 'v_client_current_stage', CAST(COUNT(DISTINCT SK_ID_CURR) AS BIGINT) FROM (
    SELECT SK_ID_CURR, MONTHS_BALANCE, MAX(MONTHS_BALANCE) OVER (PARTITION BY SK_ID_PREV) AS LATEST_MONTH
    FROM pos_cash_balance) WHERE MONTHS_BALANCE = LATEST_MONTH
UNION ALL
SELECT 'v_vintage_analysis', CAST(COUNT(*) AS BIGINT) FROM (
    SELECT DISTINCT c.DISBURSEMENT_MONTH, p.MONTHS_BALANCE - c.DISBURSEMENT_MONTH
    FROM pos_cash_balance p
    JOIN (SELECT SK_ID_PREV, SK_ID_CURR, MIN(MONTHS_BALANCE) AS DISBURSEMENT_MONTH
          FROM pos_cash_balance GROUP BY SK_ID_PREV, SK_ID_CURR) c ON p.SK_ID_PREV = c.SK_ID_PREV)
UNION ALL
SELECT 'v_exposure', CAST(COUNT(*) AS BIGINT) FROM application_train
