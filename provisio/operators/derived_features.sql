-- Credit-to-income ratio (zero income gets the median ratio), age and years employed, after imputation.
WITH imputed AS (
WITH a AS (
    SELECT SK_ID_CURR,
           CASE WHEN isnan(CAST(EXT_SOURCE_1 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END AS EXT_SOURCE_1,
           CASE WHEN isnan(CAST(EXT_SOURCE_2 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END AS EXT_SOURCE_2,
           CASE WHEN isnan(CAST(EXT_SOURCE_3 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END AS EXT_SOURCE_3,
           CASE WHEN isnan(CAST(AMT_INCOME_TOTAL AS DOUBLE)) THEN NULL ELSE CAST(AMT_INCOME_TOTAL AS DOUBLE) END AS AMT_INCOME_TOTAL,
           CASE WHEN isnan(CAST(AMT_CREDIT AS DOUBLE)) THEN NULL ELSE CAST(AMT_CREDIT AS DOUBLE) END AS AMT_CREDIT,
           CASE WHEN isnan(CAST(AMT_ANNUITY AS DOUBLE)) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END AS AMT_ANNUITY,
           CASE WHEN isnan(CAST(DAYS_BIRTH AS DOUBLE)) THEN NULL ELSE CAST(DAYS_BIRTH AS DOUBLE) END AS DAYS_BIRTH,
           CASE WHEN isnan(CAST(DAYS_EMPLOYED AS DOUBLE)) THEN NULL ELSE CAST(DAYS_EMPLOYED AS DOUBLE) END AS DAYS_EMPLOYED,
           CASE WHEN isnan(CAST(CNT_CHILDREN AS DOUBLE)) THEN NULL ELSE CAST(CNT_CHILDREN AS DOUBLE) END AS CNT_CHILDREN,
           CASE WHEN isnan(CAST(REGION_RATING_CLIENT AS DOUBLE)) THEN NULL ELSE CAST(REGION_RATING_CLIENT AS DOUBLE) END AS REGION_RATING_CLIENT,
           CASE WHEN isnan(CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN NULL ELSE CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END AS OBS_30_CNT_SOCIAL_CIRCLE,
           CASE WHEN isnan(CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN NULL ELSE CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END AS DEF_30_CNT_SOCIAL_CIRCLE,
           CASE WHEN isnan(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) THEN NULL ELSE CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) END AS AMT_REQ_CREDIT_BUREAU_YEAR
    FROM application_train
), m AS (
    SELECT MEDIAN(EXT_SOURCE_1) AS EXT_SOURCE_1,
           MEDIAN(EXT_SOURCE_2) AS EXT_SOURCE_2,
           MEDIAN(EXT_SOURCE_3) AS EXT_SOURCE_3,
           MEDIAN(AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL,
           MEDIAN(AMT_CREDIT) AS AMT_CREDIT,
           MEDIAN(AMT_ANNUITY) AS AMT_ANNUITY,
           MEDIAN(DAYS_BIRTH) AS DAYS_BIRTH,
           MEDIAN(DAYS_EMPLOYED) AS DAYS_EMPLOYED,
           MEDIAN(CNT_CHILDREN) AS CNT_CHILDREN,
           MEDIAN(REGION_RATING_CLIENT) AS REGION_RATING_CLIENT,
           MEDIAN(OBS_30_CNT_SOCIAL_CIRCLE) AS OBS_30_CNT_SOCIAL_CIRCLE,
           MEDIAN(DEF_30_CNT_SOCIAL_CIRCLE) AS DEF_30_CNT_SOCIAL_CIRCLE,
           MEDIAN(AMT_REQ_CREDIT_BUREAU_YEAR) AS AMT_REQ_CREDIT_BUREAU_YEAR
    FROM a
)
SELECT a.SK_ID_CURR,
       COALESCE(a.EXT_SOURCE_1, m.EXT_SOURCE_1) AS EXT_SOURCE_1,
       COALESCE(a.EXT_SOURCE_2, m.EXT_SOURCE_2) AS EXT_SOURCE_2,
       COALESCE(a.EXT_SOURCE_3, m.EXT_SOURCE_3) AS EXT_SOURCE_3,
       COALESCE(a.AMT_INCOME_TOTAL, m.AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL,
       COALESCE(a.AMT_CREDIT, m.AMT_CREDIT) AS AMT_CREDIT,
       COALESCE(a.AMT_ANNUITY, m.AMT_ANNUITY) AS AMT_ANNUITY,
       COALESCE(a.DAYS_BIRTH, m.DAYS_BIRTH) AS DAYS_BIRTH,
       COALESCE(a.DAYS_EMPLOYED, m.DAYS_EMPLOYED) AS DAYS_EMPLOYED,
       COALESCE(a.CNT_CHILDREN, m.CNT_CHILDREN) AS CNT_CHILDREN,
       COALESCE(a.REGION_RATING_CLIENT, m.REGION_RATING_CLIENT) AS REGION_RATING_CLIENT,
       COALESCE(a.OBS_30_CNT_SOCIAL_CIRCLE, m.OBS_30_CNT_SOCIAL_CIRCLE) AS OBS_30_CNT_SOCIAL_CIRCLE,
       COALESCE(a.DEF_30_CNT_SOCIAL_CIRCLE, m.DEF_30_CNT_SOCIAL_CIRCLE) AS DEF_30_CNT_SOCIAL_CIRCLE,
       COALESCE(a.AMT_REQ_CREDIT_BUREAU_YEAR, m.AMT_REQ_CREDIT_BUREAU_YEAR) AS AMT_REQ_CREDIT_BUREAU_YEAR
FROM a, m
), r AS (
    SELECT SK_ID_CURR, DAYS_BIRTH, DAYS_EMPLOYED,
           CASE WHEN AMT_INCOME_TOTAL <> 0 THEN AMT_CREDIT / AMT_INCOME_TOTAL END AS RATIO
    FROM imputed
)
SELECT SK_ID_CURR, COALESCE(RATIO, (SELECT MEDIAN(RATIO) FROM r)) AS CREDIT_INCOME_RATIO,
       -DAYS_BIRTH / 365e0 AS AGE_YEARS,
       CASE WHEN DAYS_EMPLOYED > 0 THEN 0e0 ELSE -DAYS_EMPLOYED / 365e0 END AS YEARS_EMPLOYED
FROM r
