-- Days to the next Sunday (0 on a Sunday) added to the item time.
SELECT DISTINCT expenditure_item_id,
  expenditure_item_date + to_days(CAST((7 - isodow(expenditure_item_date)) AS INTEGER)) AS week_ending
FROM expenditure_items
