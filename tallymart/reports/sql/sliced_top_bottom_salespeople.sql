WITH people AS (
    SELECT selection_id, salesperson_id, salesperson_name, sum(profit) AS profit
    FROM ${selected_sales}
    GROUP BY ALL
),
placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY selection_id ORDER BY profit DESC, salesperson_id) AS top,
        row_number() OVER (PARTITION BY selection_id ORDER BY profit, salesperson_id) AS bottom
    FROM people
    WHERE salesperson_id IS NOT NULL AND profit IS NOT NULL
)
SELECT selection_id, name AS side, value::INTEGER AS place, salesperson_id, salesperson_name, profit
FROM (UNPIVOT placed ON top, bottom)
WHERE value <= 3
