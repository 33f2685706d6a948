SELECT part, wbs, count(*) AS rows, count(DISTINCT shipment) AS shipments,
       CAST(sum(qty_req) AS BIGINT) AS qty_req_total
FROM wbs_map
GROUP BY part, wbs
HAVING count(*) > 1
