"""Reference SQL (DuckDB dialect) for the tenancy operators."""

ACTIVE_CONNECTIONS_SQL = """
SELECT organization_id AS client_id, brand_id, platform, platform_account_id, api_key, access_token
FROM connections WHERE is_active AND platform = 'youtube'
"""

ORG_BRANDS_SQL = """
SELECT organization_id, count(*) AS brand_count,
       list({'brand_id': brand_id, 'brand_name': brand_name} ORDER BY brand_id, brand_name) AS brands
FROM brands GROUP BY organization_id
"""

USER_ORGANIZATIONS_SQL = """
SELECT m.user_id, m.client_id, o.client_name, m.role
FROM members m JOIN orgs o ON m.client_id = o.client_id
"""

PLATFORM_CONNECTIONS_SQL = """
SELECT c.organization_id, c.brand_id, b.brand_name, c.platform, c.platform_account_id, c.is_active
FROM connections c JOIN brands b ON c.organization_id = b.organization_id AND c.brand_id = b.brand_id
"""

CONNECTED_BRANDS_SQL = """
WITH p AS (SELECT DISTINCT organization_id, brand_id FROM brands),
f AS (SELECT p.*, EXISTS (SELECT 1 FROM connections c WHERE c.organization_id = p.organization_id
                          AND c.brand_id = p.brand_id) AS has_connection FROM p)
SELECT * FROM f
UNION ALL
SELECT organization_id, 'All', bool_or(has_connection) FROM f GROUP BY organization_id
"""

DISTINCT_PLATFORM_KEYS_SQL = """
SELECT organization_id, platform, 'Key ending in ...' || right(api_key, 4) AS masked_key
FROM (SELECT DISTINCT organization_id, platform, api_key FROM connections WHERE api_key IS NOT NULL)
"""

TENANT_IDS_SQL = """
SELECT organization_id, brand_name, replace(lower(brand_name), ' ', '_') AS derived_id,
       brand_id AS stored_id, replace(lower(brand_name), ' ', '_') = brand_id AS matches
FROM brands
"""

ACCOUNT_HANDLES_SQL = """
SELECT organization_id, brand_id, platform, platform_account_id,
  CASE WHEN lower(platform) = 'tiktok' THEN replace(platform_account_id, '@', '')
       ELSE platform_account_id END AS handle,
  CASE lower(platform)
    WHEN 'tiktok' THEN 'https://www.tiktok.com/@' || replace(platform_account_id, '@', '')
    WHEN 'instagram' THEN 'https://www.instagram.com/' || platform_account_id || '/'
    WHEN 'facebook' THEN 'https://www.facebook.com/' || platform_account_id END AS profile_url
FROM connections
"""

ORPHANED_ROWS_SQL = """
WITH used AS (
  SELECT 'members' AS table_name, 'orgs' AS refers_to, client_id AS a, '' AS b FROM members UNION ALL
  SELECT 'brands' AS table_name, 'orgs' AS refers_to, organization_id AS a, '' AS b FROM brands UNION ALL
  SELECT 'connections' AS table_name, 'orgs' AS refers_to, organization_id AS a, '' AS b FROM connections UNION ALL
  SELECT 'connection_changes' AS table_name, 'orgs' AS refers_to, organization_id AS a, '' AS b FROM connection_changes UNION ALL
  SELECT 'bronze_posts' AS table_name, 'orgs' AS refers_to, client_id AS a, '' AS b FROM bronze_posts UNION ALL
  SELECT 'post_stats' AS table_name, 'orgs' AS refers_to, client_id AS a, '' AS b FROM post_stats UNION ALL
  SELECT 'ideas' AS table_name, 'orgs' AS refers_to, client_id AS a, '' AS b FROM ideas UNION ALL
  SELECT 'idea_pairs' AS table_name, 'orgs' AS refers_to, client_id AS a, '' AS b FROM idea_pairs UNION ALL
  SELECT 'idea_files' AS table_name, 'orgs' AS refers_to, client_id AS a, '' AS b FROM idea_files UNION ALL
  SELECT 'source_docs' AS table_name, 'orgs' AS refers_to, client_id AS a, '' AS b FROM source_docs UNION ALL
  SELECT 'connections', 'brands', organization_id, brand_id FROM connections WHERE brand_id <> 'All' UNION ALL
  SELECT 'connection_changes', 'brands', organization_id, brand_id FROM connection_changes WHERE brand_id <> 'All' UNION ALL
  SELECT 'bronze_posts', 'brands', client_id, brand_id FROM bronze_posts WHERE brand_id <> 'All' UNION ALL
  SELECT 'post_stats', 'brands', client_id, brand_id FROM post_stats WHERE brand_id <> 'All' UNION ALL
  SELECT 'ideas', 'brands', client_id, brand_id FROM ideas WHERE brand_id <> 'All' UNION ALL
  SELECT 'idea_pairs', 'brands', client_id, brand_id FROM idea_pairs WHERE brand_id <> 'All' UNION ALL
  SELECT 'idea_files', 'brands', client_id, brand_id FROM idea_files WHERE brand_id <> 'All' UNION ALL
  SELECT 'source_docs', 'brands', client_id, brand_id FROM source_docs WHERE brand_id <> 'All' UNION ALL
  SELECT 'idea_files', 'members', client_id, uploaded_by FROM idea_files UNION ALL
  SELECT 'landed_pages', 'connections', platform_account_id, '' FROM landed_pages UNION ALL
  SELECT 'generator_replies', 'source_docs', doc_id::VARCHAR, '' FROM generator_replies),
known AS (
  SELECT 'orgs' AS refers_to, client_id AS a, '' AS b FROM orgs UNION
  SELECT 'brands', organization_id, brand_id FROM brands UNION
  SELECT 'members', client_id, user_id FROM members UNION
  SELECT 'connections', platform_account_id, '' FROM connections UNION
  SELECT 'source_docs', doc_id::VARCHAR, '' FROM source_docs),
checked AS (SELECT u.*, k.a IS NULL AS missing FROM used u LEFT JOIN known k USING (refers_to, a, b)
            WHERE u.a IS NOT NULL AND u.b IS NOT NULL)
SELECT table_name, refers_to, count(*) AS rows_checked, count(*) FILTER (missing) AS orphaned_rows,
       count(DISTINCT (a, b)) FILTER (missing) AS missing_keys
FROM checked GROUP BY table_name, refers_to
"""
