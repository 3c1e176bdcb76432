-- Kaplan-Meier survival of loans until they are first over 90 days past due.
WITH loans AS (
    SELECT SK_ID_PREV, MIN(MONTHS_BALANCE) AS FIRST_MONTH, MAX(MONTHS_BALANCE) AS LAST_MONTH,
           MIN(MONTHS_BALANCE) FILTER (WHERE SK_DPD > 90) AS DEFAULT_MONTH
    FROM pos_cash_balance GROUP BY 1
), exits AS (
    SELECT COALESCE(DEFAULT_MONTH, LAST_MONTH) - FIRST_MONTH AS MOB, DEFAULT_MONTH IS NOT NULL AS DEFAULTED FROM loans
), rates AS (
    SELECT m.MOB, (SELECT COUNT(*) FROM exits e WHERE e.MOB >= m.MOB) AS AT_RISK,
           (SELECT COUNT(*) FROM exits e WHERE e.MOB = m.MOB AND e.DEFAULTED) AS DEFAULTS
    FROM (SELECT DISTINCT MOB FROM exits) m
)
SELECT MOB, AT_RISK, DEFAULTS, DEFAULTS / AT_RISK AS HAZARD,
       PRODUCT(1 - DEFAULTS / AT_RISK) OVER (ORDER BY MOB) AS SURVIVAL
FROM rates
