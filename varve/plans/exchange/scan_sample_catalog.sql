SELECT 'region' AS table_name, count(*) AS row_count, count(DISTINCT r_regionkey) AS key_count,
       min(r_regionkey) AS min_key, max(r_regionkey) AS max_key
FROM region
UNION ALL SELECT 'nation', count(*), count(DISTINCT n_nationkey), min(n_nationkey), max(n_nationkey) FROM nation
UNION ALL SELECT 'customer', count(*), count(DISTINCT c_custkey), min(c_custkey), max(c_custkey) FROM customer
UNION ALL SELECT 'supplier', count(*), count(DISTINCT s_suppkey), min(s_suppkey), max(s_suppkey) FROM supplier
UNION ALL SELECT 'part', count(*), count(DISTINCT p_partkey), min(p_partkey), max(p_partkey) FROM part
UNION ALL SELECT 'orders', count(*), count(DISTINCT o_orderkey), min(o_orderkey), max(o_orderkey) FROM orders
UNION ALL SELECT 'lineitem', count(*), count(DISTINCT l_orderkey), min(l_orderkey), max(l_orderkey) FROM lineitem
