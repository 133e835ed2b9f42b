"""DuckDB SQL equivalents of the monitoring jobs that produce exact results."""

from loanflow.plans.preparation_sql import NUMERIC_VALUES

_TRAIN_TEST_STATISTICS = f"""
SELECT feature, label IS NULL AS is_test, avg((value IS NULL)::INT) AS null_share,
       avg(value) AS mean,
       CASE WHEN count(value) > 1 AND min(value) = max(value) THEN 0 ELSE stddev_samp(value) END
           AS std
FROM ({NUMERIC_VALUES})
GROUP BY feature, is_test
"""

TRAIN_TEST_DRIFT = f"""
WITH sides AS ({_TRAIN_TEST_STATISTICS})
SELECT feature, train.null_share AS train_null_share, test.null_share AS test_null_share,
       train.mean AS train_mean, test.mean AS test_mean, train.std AS train_std,
       test.std AS test_std, (test.mean - train.mean) / nullif(train.std, 0) AS shift
FROM (FROM sides WHERE NOT is_test) train FULL JOIN (FROM sides WHERE is_test) test USING (feature)
"""
