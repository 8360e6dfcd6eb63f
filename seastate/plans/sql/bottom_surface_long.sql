WITH {{bottom_surface}}
SELECT date, Ecosystem_sub, 'meanbt' AS index, meanbt AS temperature FROM pairs
UNION ALL
SELECT date, Ecosystem_sub, 'meansst' AS index, meansst AS temperature FROM pairs
