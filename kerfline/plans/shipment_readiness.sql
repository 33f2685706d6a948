WITH needs AS (
  SELECT upper(trim(part)) AS part, shipment, sum(qty_req) AS required, sum(coalesce(qty_conf, 0)) AS confirmed
  FROM wbs_map WHERE qty_req > 0 GROUP BY ALL
), burned AS (
  SELECT upper(trim(part_name)) AS part_name, sum(qty) AS burned
  FROM (SELECT DISTINCT arc_id, part_name, qty, trans_type, wo FROM burn_archive)
  WHERE trans_type = 'SN102' AND coalesce(wo, '') NOT IN ('REMAKES', 'EXTRAS') GROUP BY 1
), served AS (
  SELECT n.*, greatest(0, least(required, greatest(coalesce(burned, 0), 0)
    - (SELECT coalesce(sum(e.required), 0) FROM needs e WHERE e.part = n.part AND e.shipment < n.shipment))) AS cut
  FROM needs n LEFT JOIN burned b ON b.part_name = regexp_replace(n.part, '-', '_')
)
SELECT left(part, 8) AS job, shipment, count(*) AS parts, sum(required)::BIGINT AS required, sum(confirmed)::BIGINT AS confirmed,
       sum(cut)::BIGINT AS cut, count(*) FILTER (cut < required) AS missing_parts
FROM served GROUP BY 1, 2
