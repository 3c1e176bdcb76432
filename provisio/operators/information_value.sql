-- Weight of evidence per bin and information value of each raw model input.
WITH numbers AS (
    UNPIVOT (SELECT TARGET, CAST(COLUMNS(['EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3', 'AMT_INCOME_TOTAL', 'AMT_CREDIT',
                 'AMT_ANNUITY', 'DAYS_BIRTH', 'DAYS_EMPLOYED', 'CNT_CHILDREN', 'REGION_RATING_CLIENT',
                 'OBS_30_CNT_SOCIAL_CIRCLE', 'DEF_30_CNT_SOCIAL_CIRCLE', 'AMT_REQ_CREDIT_BUREAU_YEAR']) AS DOUBLE)
             FROM application_train)
    ON COLUMNS(* EXCLUDE TARGET) INTO NAME INPUT VALUE RAW
), present AS (
    SELECT TARGET, INPUT, RAW FROM numbers WHERE NOT isnan(RAW)
), ranked AS (
    SELECT *, RANK() OVER (PARTITION BY INPUT ORDER BY RAW) - 1 AS BELOW, COUNT(*) OVER (PARTITION BY INPUT) AS N FROM present
), levels AS (
    UNPIVOT (SELECT TARGET, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_INCOME_TYPE FROM application_train)
    ON COLUMNS(* EXCLUDE TARGET) INTO NAME INPUT VALUE LEVEL
), known AS (
    SELECT INPUT, CAST(1 + 10 * BELOW // N AS INTEGER) AS BIN, RAW, NULL AS LEVEL, TARGET FROM ranked
    UNION ALL
    SELECT INPUT, CAST(DENSE_RANK() OVER (PARTITION BY INPUT ORDER BY LEVEL) AS INTEGER), NULL, LEVEL, TARGET FROM levels
), bins AS (
    SELECT INPUT, BIN, MIN(RAW) AS LO, MAX(RAW) AS HI, MIN(LEVEL) AS LEVEL,
           COUNT(*) FILTER (WHERE TARGET = 1) AS DEFAULTS, COUNT(*) FILTER (WHERE TARGET <> 1) AS NON_DEFAULTS
    FROM known GROUP BY INPUT, BIN
), totals AS (
    SELECT COUNT(*) FILTER (WHERE TARGET = 1) AS D, COUNT(*) FILTER (WHERE TARGET <> 1) AS G FROM application_train
), complete AS (
    SELECT * FROM bins
    UNION ALL
    -- Missing values are what the known bins leave of all applications.
    SELECT INPUT, 0, NULL, NULL, NULL, D - SUM(DEFAULTS), G - SUM(NON_DEFAULTS) FROM bins, totals
    GROUP BY INPUT, D, G HAVING D + G > SUM(DEFAULTS + NON_DEFAULTS)
), shares AS (
    SELECT *, COALESCE(NULLIF(DEFAULTS / NULLIF(D, 0), 0), IF(D > 0, 0.0001, NULL)) AS B,
           COALESCE(NULLIF(NON_DEFAULTS / NULLIF(G, 0), 0), IF(G > 0, 0.0001, NULL)) AS S
    FROM complete, totals
)
SELECT INPUT, BIN, LO, HI, LEVEL, CAST(DEFAULTS AS BIGINT) AS DEFAULTS, CAST(NON_DEFAULTS AS BIGINT) AS NON_DEFAULTS,
       LN(S / B) AS WOE, SUM((S - B) * LN(S / B)) OVER (PARTITION BY INPUT) AS IV
FROM shares
