-- First observed month per (loan, client) pair.
SELECT SK_ID_PREV, SK_ID_CURR, MIN(MONTHS_BALANCE) AS DISBURSEMENT_MONTH
FROM pos_cash_balance GROUP BY SK_ID_PREV, SK_ID_CURR
