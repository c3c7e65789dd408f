WITH RECURSIVE names AS (
    SELECT product_name, count(*) AS n_rows FROM sensor_feed WHERE product_name IS NOT NULL GROUP BY ALL
), patterns AS (
    SELECT product_name, substr(product_name, 1, cut) AS head,
           unnest([substr(product_name, cut + 1), substr(product_name, cut + 2)]) AS tail
    FROM (SELECT product_name, unnest(range(length(product_name) + 1)) AS cut FROM names)
), links AS (
    SELECT DISTINCT one.product_name AS a, two.product_name AS b FROM patterns one JOIN patterns two USING (head, tail)
), reached AS (
    SELECT product_name, product_name AS member FROM names
    UNION
    SELECT product_name, b FROM reached JOIN links ON a = member
)
SELECT own.product_name, own.n_rows, first(member ORDER BY other.n_rows DESC, member) AS main_name,
       count(*) AS group_size
FROM reached
JOIN names own ON own.product_name = reached.product_name
JOIN names other ON other.product_name = member
GROUP BY own.product_name, own.n_rows
HAVING group_size > 1
