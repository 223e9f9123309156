WITH lines AS (
    SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_extendedprice, l_shipdate
    FROM lineitem WHERE l_linenumber IS NOT NULL AND l_shipdate > '1900-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY l_orderkey, l_linenumber
        ORDER BY l_shipdate DESC, l_extendedprice DESC NULLS LAST, l_partkey DESC NULLS LAST,
                 l_suppkey DESC NULLS LAST
    ) = 1
)
SELECT lines.*, dim_order_key, dim_part_key, dim_supplier_key, o_custkey, p_name, s_name
FROM lines
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY o_orderkey) AS dim_order_key FROM orders)
       ON o_orderkey = l_orderkey
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY p_partkey) AS dim_part_key FROM part)
       ON p_partkey = l_partkey
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY s_suppkey) AS dim_supplier_key FROM supplier)
       ON s_suppkey = l_suppkey
