-- Dummies of the three categorical inputs: sorted levels (code point order), first level dropped.
WITH src AS (
    SELECT SK_ID_CURR, 'NAME_EDUCATION_TYPE' AS SOURCE_COLUMN, NAME_EDUCATION_TYPE AS V FROM application_train
    UNION ALL SELECT SK_ID_CURR, 'NAME_FAMILY_STATUS', NAME_FAMILY_STATUS FROM application_train
    UNION ALL SELECT SK_ID_CURR, 'NAME_INCOME_TYPE', NAME_INCOME_TYPE FROM application_train
), levels AS (
    SELECT SOURCE_COLUMN, LEVEL FROM (
        SELECT SOURCE_COLUMN, V AS LEVEL,
               ROW_NUMBER() OVER (PARTITION BY SOURCE_COLUMN ORDER BY V COLLATE C) AS RN
        FROM (SELECT DISTINCT SOURCE_COLUMN, V FROM src WHERE V IS NOT NULL)
    ) WHERE RN > 1
)
SELECT s.SK_ID_CURR, l.SOURCE_COLUMN, l.LEVEL, l.SOURCE_COLUMN || '_' || l.LEVEL AS FEATURE,
       CAST(CASE WHEN s.V IS NOT DISTINCT FROM l.LEVEL THEN 1 ELSE 0 END AS INTEGER) AS VALUE
FROM src s JOIN levels l ON s.SOURCE_COLUMN = l.SOURCE_COLUMN
