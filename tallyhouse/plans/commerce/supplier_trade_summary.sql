WITH o AS (
    SELECT *, o_custkey IS NOT NULL AND 1 = row_number() OVER (
                  PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey) AS is_first
    FROM orders WHERE o_orderdate IS NOT NULL
)
SELECT l_suppkey AS supplier_id, date_trunc('month', o_orderdate)::DATE AS month_start,
       s_name AS supplier_name,
       count(DISTINCT o_orderkey) AS order_count,
       count(DISTINCT o_custkey) AS buyers,
       coalesce(sum(l_extendedprice), 0) AS amount,
       coalesce(sum(l_extendedprice) FILTER (l_returnflag = 'R'), 0) AS refund_amount,
       count(DISTINCT o_orderkey) FILTER (l_linestatus = 'F') AS shipped_orders,
       count(DISTINCT o_orderkey) FILTER (is_first) AS first_orders,
       coalesce(sum(l_extendedprice) FILTER (is_first), 0) AS first_amount
FROM lineitem JOIN o ON o_orderkey = l_orderkey LEFT JOIN supplier ON s_suppkey = l_suppkey
WHERE l_suppkey IS NOT NULL
GROUP BY ALL
