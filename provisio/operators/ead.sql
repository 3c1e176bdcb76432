-- EAD: credit amount, missing amounts filled with the exact median credit.
WITH a AS (SELECT SK_ID_CURR, CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS CREDIT
           FROM application_train)
SELECT SK_ID_CURR, COALESCE(CREDIT, (SELECT MEDIAN(CREDIT) FROM a)) AS EAD FROM a
