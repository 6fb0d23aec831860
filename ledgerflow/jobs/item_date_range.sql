SELECT DISTINCT expenditure_item_id, expenditure_item_date FROM expenditure_items
WHERE CAST(expenditure_item_date AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-03-06'
