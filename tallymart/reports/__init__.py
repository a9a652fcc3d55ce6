"""Read-only reports on revenue, profit, discounts, customers, products and salespeople."""
