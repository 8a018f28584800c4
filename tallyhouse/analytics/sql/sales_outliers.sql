-- Whole, half and quarter cents are exact as doubles.
-- uses: current_amounts
WITH centred AS (
    SELECT *, (weekly_sales::DECIMAL(28, 2) * 100)::DOUBLE AS cents, median(cents) OVER series AS middle
    FROM current_amounts
    WINDOW series AS (PARTITION BY store_id, dept_id)
    QUALIFY count(*) OVER series >= 13
)
SELECT store_id, dept_id, dt, weekly_sales, middle / 100 AS median_sales, deviation / 100 AS median_deviation,
       (cents - middle) / deviation AS score
FROM (SELECT *, median(abs(cents - middle)) OVER (PARTITION BY store_id, dept_id) AS deviation FROM centred)
WHERE deviation > 0 AND abs(cents - middle) > 6 * deviation
