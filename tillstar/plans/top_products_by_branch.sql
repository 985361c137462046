-- The five best-selling products of each branch.
{judged_feed},
{clean_feed}
SELECT branch_name, city, CAST(rank AS INTEGER) AS rank, product_name, units FROM (
  SELECT *, row_number() OVER (PARTITION BY branch_name, city ORDER BY units DESC, product_name ASC) AS rank
  FROM (SELECT branch_name, city, product_name, CAST(sum(amount) AS BIGINT) AS units
        FROM clean GROUP BY ALL)) WHERE rank <= 5
