-- Exposure view: raw EAD, LGD from the realty flag, age, years employed, credit-to-income.
WITH a AS (
    SELECT SK_ID_CURR, FLAG_OWN_REALTY, DAYS_BIRTH, DAYS_EMPLOYED,
           CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS CREDIT,
           CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS INCOME
    FROM application_train
)
SELECT SK_ID_CURR, CREDIT AS EAD,
       CASE WHEN FLAG_OWN_REALTY = 'Y' THEN 0.45e0 ELSE 0.75e0 END AS LGD,
       CAST(ROUND(CAST(CAST(-DAYS_BIRTH / 365e0 AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS AGE,
       CAST(ROUND(CAST(CAST(-DAYS_EMPLOYED / 365e0 AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS YEARS_EMPLOYED,
       INCOME AS AMT_INCOME_TOTAL,
       CAST(ROUND(CAST(CAST(CREDIT / NULLIF(INCOME, 0) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
           AS CREDIT_INCOME_RATIO
FROM a
