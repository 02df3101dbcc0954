"""SQL building blocks shared by the DuckDB statements that check the query plans.

Each plan module keeps, next to a query, a DuckDB statement over the raw tables
that states the same result independently; the tests run both and compare.
"""

# cell_readings with the enrichment rules: strict MM-dd-yyyy day, coordinates
# known/filled, and the KPIs the plans use with non-finite values as NULL.
ENRICHED_READINGS_CTE = """
enriched AS (
  SELECT
    row_id, date_raw, cell_name, enodeb_name, governorate,
    CASE WHEN regexp_full_match(date_raw, '[0-9][0-9]-[0-9][0-9]-[0-9][0-9][0-9][0-9]')
         THEN CAST(try_strptime(date_raw, '%m-%d-%Y') AS DATE) END AS day,
    (latitude IS NOT NULL AND NOT isnan(latitude)
     AND longitude IS NOT NULL AND NOT isnan(longitude)) AS has_location,
    CASE WHEN latitude IS NULL OR isnan(latitude) THEN 0.0 ELSE latitude END AS latitude,
    CASE WHEN longitude IS NULL OR isnan(longitude) THEN 0.0 ELSE longitude END AS longitude,
    CASE WHEN isfinite(prb_load_dl) THEN prb_load_dl END AS prb_load_dl,
    CASE WHEN isfinite(prb_load_ul) THEN prb_load_ul END AS prb_load_ul,
    CASE WHEN isfinite(dl_user_thrput) THEN dl_user_thrput END AS dl_user_thrput,
    CASE WHEN isfinite(avg_users) THEN avg_users END AS avg_users,
    CASE WHEN isfinite(total_traffic_gb) THEN total_traffic_gb END AS total_traffic_gb
  FROM cell_readings
)
"""
