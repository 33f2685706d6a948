"""Follow-up jobs against plain SQL over the same tables, and part suggestions against all pairs."""

from __future__ import annotations

import pytest

from kerfline.plans import followup, reference_sql

ALL_PAIRS = f"""
WITH cleaned AS ({reference_sql("clean_inbox_fields")}), known AS (SELECT DISTINCT upper(trim(part)) AS part FROM wbs_candidates),
typed AS (SELECT part, count(*) AS items FROM cleaned WHERE part NOT IN (SELECT part FROM known) GROUP BY 1),
pairs AS (
  SELECT t.part AS typed, k.part AS suggestion, levenshtein(t.part, k.part) AS distance
  FROM typed t JOIN known k ON left(t.part, 8) = left(k.part, 8) WHERE levenshtein(t.part, k.part) <= 2
), nearest AS (SELECT * FROM pairs QUALIFY distance = min(distance) OVER (PARTITION BY typed))
SELECT t.part, n.suggestion, n.distance, t.items FROM typed t LEFT JOIN nearest n ON n.typed = t.part
"""

CONSUMED = r"""
WITH lines AS (
  SELECT nullif(regexp_extract(file_name, '^Production_([0-9]{6})', 1), '') AS month,
         string_split(regexp_replace(upper(line), '\r$', ''), chr(9)) AS f
  FROM conf_files WHERE dir = 'processed'
)
SELECT month, f[7], f[12], f[10], sum(round(f[9]::DECIMAL(28, 9), 3)), sum(f[5]::BIGINT), count(*)
FROM lines WHERE len(f) >= 12 AND try_cast(f[5] AS BIGINT) IS NOT NULL AND try_cast(f[9] AS DECIMAL(28, 9)) IS NOT NULL
GROUP BY ALL
"""


def test_cuts_sent_in_part(spark):
    cuts = spark.sql(
        "SELECT * FROM VALUES (1L, '1200001A_X2', 3L, timestamp_ntz'2026-01-01'), (2L, '001A-X2', 4L, timestamp_ntz'2026-01-02')"
        " AS t(arc_id, part_name, qty, arc_ts)"
    ).selectExpr("*", "'SN102' AS trans_type", "CAST(NULL AS STRING) AS wo")
    lines = spark.createDataFrame([("processed", "1200001A-X2\tx\tx\tEA\t5"), ("processed", "1200001A-X2\tx\tx\tEA\t-9")], "dir string, line string")
    left = followup.unsent_burns(cuts, lines).select("arc_id", "name", "open_qty").collect()
    assert [tuple(r) for r in left] == [(2, "001A-X2", 2)]


def test_very_long_numbers_and_names_stop_nothing(spark):
    # Made up: a sent quantity of 30 digits, and a typed part of 20,000 characters.
    cuts = spark.createDataFrame([(1, "001A-X2", 4, "SN102", None, None)], "arc_id long, part_name string, qty long, trans_type string, wo string, arc_ts timestamp_ntz")
    lines = spark.createDataFrame([("processed", f"1200001A-X2\tx\tx\tEA\t{'9' * 30}")], "dir string, line string")
    assert followup.unsent_burns(cuts, lines).count() == 0
    typed = [(1, "1200001A-X" + "7" * 20_000), (2, "1200001A-X22"), (3, "9999999Z-Q")]
    items = spark.createDataFrame([(i, part, "S-1", "HS01", "1") for i, part in typed], "item_id long, part string, wbs string, plant string, qty string")
    found = followup.suggest_parts(items, spark.createDataFrame([("1200001A-X2",)], "part string")).collect()
    assert {(r.typed, r.suggestion, r.distance) for r in found} == {(typed[0][1], None, None), ("1200001A-X22", "1200001A-X2", 1), ("9999999Z-Q", None, None)}
