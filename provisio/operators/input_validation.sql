-- Rows breaking each input rule.
WITH app AS (
    SELECT 'application_train' AS TABLE_NAME, 'duplicate_key' AS CHECK_NAME,
           CAST(COALESCE(SUM(n), 0) AS BIGINT) AS VIOLATIONS
    FROM (SELECT COUNT(*) AS n FROM application_train GROUP BY SK_ID_CURR HAVING COUNT(*) > 1)
    UNION ALL
    SELECT 'application_train', 'target_not_binary',
           CAST(COUNT(*) FILTER (WHERE TARGET IS NULL OR TARGET NOT IN (0, 1)) AS BIGINT) FROM application_train
    UNION ALL
    SELECT 'application_train', 'nan_value', CAST(COUNT(*) FILTER (WHERE
        COALESCE(isnan(AMT_INCOME_TOTAL) OR isnan(AMT_CREDIT) OR isnan(AMT_ANNUITY) OR isnan(AMT_GOODS_PRICE)
        OR isnan(DAYS_REGISTRATION) OR isnan(CNT_FAM_MEMBERS) OR isnan(EXT_SOURCE_1) OR isnan(EXT_SOURCE_2)
        OR isnan(EXT_SOURCE_3) OR isnan(OBS_30_CNT_SOCIAL_CIRCLE) OR isnan(DEF_30_CNT_SOCIAL_CIRCLE)
        OR isnan(OBS_60_CNT_SOCIAL_CIRCLE) OR isnan(DEF_60_CNT_SOCIAL_CIRCLE) OR isnan(AMT_REQ_CREDIT_BUREAU_YEAR), FALSE)
    ) AS BIGINT) FROM application_train
), hist AS (
    SELECT 'pos_cash_balance' AS TABLE_NAME, 'repeated_row' AS CHECK_NAME,
           CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS VIOLATIONS
    FROM (SELECT COUNT(*) AS n FROM pos_cash_balance
          GROUP BY SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE, CNT_INSTALMENT, CNT_INSTALMENT_FUTURE,
                   NAME_CONTRACT_STATUS, SK_DPD, SK_DPD_DEF)
    UNION ALL
    SELECT 'pos_cash_balance', 'conflicting_month', CAST(COALESCE(SUM(n), 0) AS BIGINT)
    FROM (SELECT COUNT(*) AS n, COUNT(DISTINCT SK_DPD) + MAX(CASE WHEN SK_DPD IS NULL THEN 1 ELSE 0 END) AS vals
          FROM pos_cash_balance GROUP BY SK_ID_PREV, MONTHS_BALANCE) WHERE vals >= 2
    UNION ALL
    SELECT 'pos_cash_balance', 'null_dpd', CAST(COUNT(*) AS BIGINT) FROM pos_cash_balance WHERE SK_DPD IS NULL
    UNION ALL
    SELECT 'pos_cash_balance', 'loan_many_clients', CAST(COALESCE(SUM(n), 0) AS BIGINT)
    FROM (SELECT COUNT(*) AS n, COUNT(DISTINCT SK_ID_CURR) AS c FROM pos_cash_balance GROUP BY SK_ID_PREV) WHERE c >= 2
    UNION ALL
    SELECT 'pos_cash_balance', 'orphan_client', CAST(COUNT(*) AS BIGINT) FROM pos_cash_balance
    WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application_train)
)
SELECT * FROM app UNION ALL SELECT * FROM hist
