SELECT unnest(['yes', 'true', 'correct', '1']) AS word, 'pass' AS pass_fail
UNION ALL SELECT unnest(['no', 'false', 'incorrect', '0']), 'fail'
