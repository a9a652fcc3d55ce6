SELECT *, 'kept' AS load_action FROM dim_salesperson
UNION ALL
SELECT *, 'inserted' FROM ${sold_salespeople} sold ANTI JOIN dim_salesperson USING (salesperson_id)
