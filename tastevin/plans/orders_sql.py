"""DuckDB reference query for the profiling job in ``orders``."""

LARGEST_ORDER_DIFFERENCES = """
WITH order_rows AS (
    SELECT sum(l_extendedprice::DECIMAL(28, 2)) >= 300000 AS high_value,
        [count(*), sum(l_quantity), avg(l_discount::DECIMAL(28, 2)), avg(l_tax::DECIMAL(28, 2)),
         max(l_extendedprice), min(l_extendedprice)] AS features
    FROM lineitem
    WHERE isfinite(l_quantity) AND isfinite(l_extendedprice)
      AND isfinite(l_discount) AND isfinite(l_tax)
    GROUP BY l_orderkey
), differences AS (
    SELECT feature_pos, feature,
        avg(value) FILTER (high_value) - avg(value) FILTER (NOT high_value) AS mean_diff
    FROM (SELECT high_value, unnest(features) AS value, unnest(range(6))::INTEGER AS feature_pos,
              unnest(['n_lines', 'total_qty', 'avg_discount', 'avg_tax', 'max_price', 'min_price'])
                  AS feature
          FROM order_rows)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY abs(mean_diff) DESC, feature_pos)::INTEGER AS rank, *
FROM differences WHERE mean_diff IS NOT NULL QUALIFY rank <= 5"""
