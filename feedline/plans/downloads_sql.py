"""Reference SQL (DuckDB dialect) for the download-list queries in ``feedline.plans.downloads``."""

INCREMENTAL_INGEST_SQL = """
SELECT DISTINCT l.source, l.destination
FROM download_list l
WHERE NOT EXISTS (SELECT 1 FROM download_files f WHERE f.path = l.destination)
"""

MANIFEST_INGEST_SQL = """
WITH d AS (SELECT destination, min(source) AS source FROM download_list GROUP BY destination)
SELECT d.destination, d.source, f.path IS NOT NULL AS landed, f.length, f.modificationTime AS modified
FROM d LEFT JOIN download_files f ON f.path = d.destination
"""
