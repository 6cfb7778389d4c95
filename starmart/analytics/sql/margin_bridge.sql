-- uses: sales_detail
WITH yearly AS (
    SELECT
        category, product_key, order_year, sum(quantity) AS units, sum(gross_margin) AS margin,
        sum(sales_amount) / units AS price, sum(sales_amount - gross_margin) / units AS cost
    FROM sales_detail
    WHERE unit_cost IS NOT NULL
    GROUP BY category, product_key, order_year
),
compared AS (
    SELECT category, order_year, new, old, coalesce(new.units > 0 AND old.units > 0, false) AS continued
    FROM yearly new
    FULL JOIN (SELECT * REPLACE (order_year + 1 AS order_year) FROM yearly) old
        USING (category, product_key, order_year)
)
SELECT
    category, order_year,
    sum(coalesce(old.margin, 0)) AS prior_margin,
    sum(if(continued, (new.units - old.units) * (old.margin / old.units), 0)) AS volume_effect,
    sum(if(continued, new.units * (new.price - old.price), 0)) AS price_effect,
    sum(if(continued, new.units * (old.cost - new.cost), 0)) AS cost_effect,
    sum(if(continued, 0, coalesce(new.margin, 0) - coalesce(old.margin, 0))) AS assortment_effect,
    sum(coalesce(new.margin, 0)) AS gross_margin
FROM compared
WHERE order_year > (SELECT min(order_year) FROM yearly) AND order_year <= (SELECT max(order_year) FROM yearly)
GROUP BY category, order_year
