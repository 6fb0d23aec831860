SELECT DISTINCT expenditure_item_id,
  upper(strftime(expenditure_item_date, '%b-%y')) AS period,
  upper(strftime(expenditure_item_date, '%d-%b-%Y')) AS report_date
FROM expenditure_items
