SELECT p.project_id,
  (SELECT CASE WHEN count(*) = 1 THEN max(c.class_code) END FROM unnest(p.classes) AS u(c)
   WHERE c.class_category = 'Product Line') AS product_line
FROM projects p
