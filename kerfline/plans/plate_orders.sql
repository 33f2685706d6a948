SELECT DISTINCT row_no, order_no, part, descr, qty, wbs, shipment, plant
FROM order_export
WHERE (starts_with(descr, 'PL') OR starts_with(descr, 'SHT') OR starts_with(descr, 'Sheet'))
  AND starts_with(wbs, 'D-')
