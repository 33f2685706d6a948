SELECT m.part, m.wbs, m.shipment, m.qty_req, m.qty_conf
FROM wbs_map m
WHERE m.part IN (SELECT upper(trim(part)) FROM order_export WHERE starts_with(descr, 'PL'))
