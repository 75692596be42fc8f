"""DuckDB SQL for the deterministic steps of training data preparation."""

from tillsight.plans.inputs_sql import LABELLED_CUSTOMERS, in_every_scheme

_SEGMENT_COLUMNS = ", ".join(
    f"""(SELECT DISTINCT segment_id FROM customer_segments s
         WHERE s.customer_id = e.customer_id AND scheme = '{scheme}') AS {scheme}_segment"""
    for scheme in ("tier", "lifecycle", "legacy")
)

EXAMPLES_WITH_SEGMENTS = f"SELECT *, {_SEGMENT_COLUMNS} FROM ({LABELLED_CUSTOMERS}) e"

SPLIT_PLAN = f"""
    SELECT scheme, segment_id, count(*) AS n, sum(will_return)::BIGINT AS n_returned,
           CASE least(n_returned, n - n_returned)
                WHEN 0 THEN 'single_class' WHEN 1 THEN 'too_few' ELSE 'ok' END AS status,
           if(status = 'ok', n - (n + 4) // 5, NULL) AS n_train, n - n_train AS n_test
    FROM ({in_every_scheme(LABELLED_CUSTOMERS)})
    GROUP BY scheme, segment_id"""

# The self-join compares all pairs of examples, so use this only to validate small tables.
TOMEK_LINKS = f"""
    WITH examples AS ({LABELLED_CUSTOMERS}),
    nearest AS (
        SELECT a.customer_id, a.will_return, b.customer_id AS nearest_id,
               sqrt((a.recency::DOUBLE - b.recency) ** 2 + (a.frequency::DOUBLE - b.frequency) ** 2
                    + (a.monetary - b.monetary) ** 2) AS distance
        FROM examples a LEFT JOIN examples b ON a.customer_id != b.customer_id
        QUALIFY row_number() OVER (PARTITION BY a.customer_id
                                   ORDER BY round(distance, 6), nearest_id) = 1)
    SELECT a.*, coalesce(b.nearest_id = a.customer_id AND b.will_return != a.will_return, false)
                AS removed
    FROM nearest a LEFT JOIN nearest b ON b.customer_id = a.nearest_id"""
