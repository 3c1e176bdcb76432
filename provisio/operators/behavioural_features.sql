-- Repayment behaviour of each applicant; a loan's month counts once, with its highest DPD.
WITH months AS (
    SELECT SK_ID_CURR, SK_ID_PREV, MONTHS_BALANCE, MAX(SK_DPD) AS DPD FROM pos_cash_balance GROUP BY ALL
)
SELECT a.SK_ID_CURR, CAST(COUNT(m.SK_ID_PREV) > 0 AS INTEGER) AS HAS_HISTORY,
       COUNT(DISTINCT m.SK_ID_PREV) AS NUM_LOANS, COUNT(m.SK_ID_PREV) AS LOAN_MONTHS,
       COALESCE(MAX(m.DPD), 0) AS MAX_DPD,
       COALESCE(MAX(m.DPD) FILTER (WHERE m.MONTHS_BALANCE BETWEEN -11 AND 0), 0) AS MAX_DPD_12M,
       COALESCE(COUNT(*) FILTER (WHERE m.DPD > 30) / NULLIF(COUNT(m.SK_ID_PREV), 0), 0) AS ARREARS_SHARE
FROM application_train a LEFT JOIN months m USING (SK_ID_CURR)
GROUP BY a.SK_ID_CURR
