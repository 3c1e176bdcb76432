-- Applications per label and the number of model inputs (10 numeric, 3 derived, one per kept level).
WITH levels AS (
    SELECT COUNT(DISTINCT NAME_EDUCATION_TYPE) + COUNT(DISTINCT NAME_FAMILY_STATUS)
           + COUNT(DISTINCT NAME_INCOME_TYPE) - 3 AS K
    FROM application_train
)
SELECT TARGET, CAST(COUNT(*) AS BIGINT) AS COUNT, CAST(13 + (SELECT K FROM levels) AS INTEGER) AS NUM_FEATURES
FROM application_train GROUP BY TARGET
