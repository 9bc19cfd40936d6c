-- Customers who have ordered and the total of their latest orders in cents, per segment.
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate DESC NULLS LAST, o_orderkey DESC) AS rn FROM orders
)
SELECT c.c_mktsegment, count(*) AS customers, CAST(sum(CAST(round(o.o_totalprice * 100) AS BIGINT)) AS BIGINT) AS latest_cents
FROM o JOIN customer c ON o.o_custkey = c.c_custkey WHERE o.rn = 1 GROUP BY c.c_mktsegment
