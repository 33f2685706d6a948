WITH d AS (
    SELECT row_no, upper(trim(part)) AS part, wbs, plant, CAST(trunc(qty) AS BIGINT) AS qty
    FROM demand_export WHERE qty IS NOT NULL
),
s AS (SELECT row_no, upper(trim(part)) AS part, plant, wbs, CAST(trunc(qty) AS BIGINT) AS qty FROM stock_export),
stock_by_key AS (SELECT part, wbs, plant, sum(qty) AS qty FROM s GROUP BY ALL),
short AS (
    SELECT d.row_no, d.part, d.wbs, d.plant, d.qty - coalesce(k.qty, 0) AS qty
    FROM d LEFT JOIN stock_by_key k
      ON k.part = d.part AND k.wbs IS NOT DISTINCT FROM d.wbs AND k.plant IS NOT DISTINCT FROM d.plant
    WHERE d.qty - coalesce(k.qty, 0) > 0
),
lots AS (
    SELECT * FROM s
    WHERE qty > 0 AND EXISTS (SELECT 1 FROM d WHERE d.part = s.part)
      AND NOT EXISTS (SELECT 1 FROM d WHERE d.part = s.part AND d.wbs IS NOT DISTINCT FROM s.wbs)
),
dr AS (SELECT *, sum(qty) OVER (PARTITION BY part ORDER BY row_no) AS hi FROM short),
sr AS (SELECT *, sum(qty) OVER (PARTITION BY part ORDER BY row_no DESC) AS hi FROM lots),
pairs AS (
    SELECT dr.row_no AS demand_row_no, sr.row_no AS lot_row_no, dr.part,
           CAST(least(dr.hi, sr.hi) - greatest(dr.hi - dr.qty, sr.hi - sr.qty) AS BIGINT) AS qty,
           dr.plant AS to_plant, dr.wbs AS to_wbs, sr.plant AS from_plant, sr.wbs AS from_wbs
    FROM dr JOIN sr ON dr.part = sr.part AND dr.hi - dr.qty < sr.hi AND sr.hi - sr.qty < dr.hi
)
SELECT demand_row_no, lot_row_no, part, qty FROM pairs
