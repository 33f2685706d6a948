WITH t AS (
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
    ,
    firsts AS (SELECT part, min(row_no) AS first_row FROM d GROUP BY part),
    numbered AS (
        SELECT p.*, row_number() OVER (ORDER BY f.first_row, p.demand_row_no, p.lot_row_no DESC) AS seq
        FROM pairs p JOIN firsts f USING (part)
    )
    SELECT seq, (seq - 1) // 25 AS batch,
           CASE WHEN from_plant IS NOT DISTINCT FROM to_plant THEN '311' ELSE '301' END AS mvt,
           part, from_plant, from_wbs, to_plant, to_wbs, qty
    FROM numbered
)
SELECT seq + batch AS sheet_row,
       mvt AS col_a,
       'Q' AS col_b,
       part AS col_c,
       CAST(NULL AS VARCHAR) AS col_d,
       from_plant AS col_e,
       'PROD' AS col_f,
       CAST(qty AS VARCHAR) AS col_g,
       'EA' AS col_h,
       CAST(NULL AS VARCHAR) AS col_i,
       CAST(NULL AS VARCHAR) AS col_j,
       CAST(NULL AS VARCHAR) AS col_k,
       CAST(NULL AS VARCHAR) AS col_l,
       CAST(NULL AS VARCHAR) AS col_m,
       CAST(NULL AS VARCHAR) AS col_n,
       to_plant AS col_o,
       'PROD' AS col_p,
       to_wbs AS col_q,
       CAST(NULL AS VARCHAR) AS col_r,
       from_wbs AS col_s
FROM t
UNION ALL
SELECT 26 * b AS sheet_row, CAST(NULL AS VARCHAR) AS col_a, CAST(NULL AS VARCHAR) AS col_b, CAST(NULL AS VARCHAR) AS col_c, CAST(NULL AS VARCHAR) AS col_d, CAST(NULL AS VARCHAR) AS col_e, CAST(NULL AS VARCHAR) AS col_f, CAST(NULL AS VARCHAR) AS col_g, CAST(NULL AS VARCHAR) AS col_h, CAST(NULL AS VARCHAR) AS col_i, CAST(NULL AS VARCHAR) AS col_j, CAST(NULL AS VARCHAR) AS col_k, CAST(NULL AS VARCHAR) AS col_l, CAST(NULL AS VARCHAR) AS col_m, CAST(NULL AS VARCHAR) AS col_n, CAST(NULL AS VARCHAR) AS col_o, CAST(NULL AS VARCHAR) AS col_p, CAST(NULL AS VARCHAR) AS col_q, CAST(NULL AS VARCHAR) AS col_r, CAST(NULL AS VARCHAR) AS col_s
FROM (SELECT DISTINCT batch AS b FROM t WHERE batch > 0)
