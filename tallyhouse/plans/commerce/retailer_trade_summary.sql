WITH l AS (
    SELECT *, bool_or(l_linestatus = 'F') OVER (PARTITION BY l_orderkey, l_suppkey) AS shipped
    FROM lineitem WHERE l_suppkey IS NOT NULL
), o AS (
    SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey) AS nth
    FROM orders WHERE o_orderdate IS NOT NULL AND o_custkey IS NOT NULL
)
SELECT o_custkey AS buyer_id, date_trunc('month', o_orderdate)::DATE AS month_start,
       count(DISTINCT o_orderkey) AS order_count, count(DISTINCT l_suppkey) AS suppliers,
       coalesce(sum(l_extendedprice), 0) AS amount,
       coalesce(sum(l_extendedprice) FILTER (l_returnflag = 'R'), 0) AS refund_amount,
       coalesce(sum(l_extendedprice) FILTER (shipped), 0) AS shipped_amount,
       min(nth) = 1 AS is_first_month
FROM l JOIN o ON o_orderkey = l_orderkey
GROUP BY ALL
