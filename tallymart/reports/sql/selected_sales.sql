WITH selections AS (
    SELECT selection_id, year_list,
        [upper(trim(choice, ' ')) FOR choice IN category_list] AS categories,
        [upper(trim(choice, ' ')) FOR choice IN state_list] AS states,
        [upper(trim(choice, ' ')) FOR choice IN region_list] AS regions
    FROM slicer_selections
)
SELECT selection_id, sale.*
FROM selections
JOIN ${sales_view} sale
    ON (ifnull(len(year_list), 0) = 0 OR list_contains(year_list, sale.year))
    AND (ifnull(len(categories), 0) = 0
        OR list_contains(categories, upper(trim(sale.category, ' '))))
    AND (ifnull(len(states), 0) = 0 OR list_contains(states, upper(trim(sale.state, ' '))))
    AND (ifnull(len(regions), 0) = 0 OR list_contains(regions, upper(trim(sale.region, ' '))))
