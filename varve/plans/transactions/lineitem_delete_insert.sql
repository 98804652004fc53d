SELECT * FROM lineitem
WHERE l_shipdate IS NOT NULL
QUALIFY l_orderkey IS NULL OR l_linenumber IS NULL
     OR rank() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY l_shipdate::DATE DESC) = 1
