-- LGD from the exact realty flag.
SELECT SK_ID_CURR, FLAG_OWN_REALTY, CASE WHEN FLAG_OWN_REALTY = 'Y' THEN 0.45e0 ELSE 0.75e0 END AS LGD
FROM application_train
