WITH versions AS (
    SELECT o_custkey, o_orderkey, o_orderstatus, o_totalprice, o_orderpriority, o_orderdate::DATE AS valid_from
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    QUALIFY o_orderkey = max(o_orderkey) OVER (PARTITION BY o_custkey, o_orderdate::DATE)
)
SELECT *,
       coalesce(lead(valid_from) OVER (PARTITION BY o_custkey ORDER BY valid_from) - 1, DATE '9999-12-31') AS valid_to,
       upper(md5(o_custkey::VARCHAR)) AS scd_id, 0 AS dlet_flag
FROM versions
