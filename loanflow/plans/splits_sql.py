"""DuckDB SQL versions of the splits that involve no random sampling."""

from loanflow.plans.features_sql import LABELLED_LOANS, TRAINING_LOANS

CONTIGUOUS_FOLDS = """
SELECT listing_id, row_number() OVER (ORDER BY listing_id) - 1 AS row_position,
       (ntile(5) OVER (ORDER BY listing_id) - 1)::INT AS fold
FROM loan_train
"""

CLASS_WEIGHTS = f"""
SELECT listing_id, label, count(*) OVER (PARTITION BY label) AS class_size,
       count(*) OVER () / (count(DISTINCT label) OVER () * class_size) AS weight
FROM ({TRAINING_LOANS})
"""

TRAINING_SLICE = f"""
SELECT listing_id, row_number() OVER (ORDER BY label IS NULL, listing_id) - 1 AS row_position,
       CASE WHEN label IS NULL THEN 'test' ELSE 'train' END AS loan_set, due_amt, label
FROM ({LABELLED_LOANS})
QUALIFY row_position < 20000 OR label IS NULL
"""
