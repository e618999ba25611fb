-- Each upload with its status and, unless it is malformed, a map of its fields by header name.
WITH split AS (
    SELECT upload_id, target_table,
           [
               if(regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+'),
                  [
                      if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                      FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
                  ],
                  NULL)
               FOR line IN [header_line, record_line]
           ] AS lines
    FROM csv_uploads
),
mapped AS (
    SELECT upload_id, map(lines[1], [nullif(field, '') FOR field IN lines[2]]) AS fields
    FROM split
    WHERE len(lines[1]) = len(lines[2]) AND len(lines[1]) = list_unique(lines[1])
),
types AS (
    SELECT target_table, kind, unnest(names) AS name
    FROM (VALUES
        ('creators', 'int', ['follower_count', 'post_count']),
        ('parent_companies', 'date', ['founding_date']),
        ('performance_metrics', 'bigint', ['collaboration_id', 'platform_id']),
        ('performance_metrics', 'date', ['metric_date']),
        ('performance_metrics', 'decimal', ['revenue_generated']),
        ('performance_metrics', 'boolean', ['is_verified']),
        ('performance_metrics', 'int',
         ['impressions', 'unique_reach', 'clicks', 'likes', 'shares', 'comments', 'leads',
          'conversions', 'lead_quality_score'])
    ) AS lists (target_table, kind, names)
),
mistyped AS (
    SELECT upload_id
    FROM (
        SELECT upload_id, kind, fields[name] AS field
        FROM split JOIN mapped USING (upload_id) JOIN types USING (target_table)
    )
    WHERE field IS NOT NULL AND NOT CASE kind
        WHEN 'int' THEN regexp_full_match(field, '-?[0-9]+')
            AND try_cast(field AS INTEGER) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(field, '-?[0-9]+')
            AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'decimal' THEN regexp_full_match(field, '-?[0-9]+(\.[0-9][0-9]?)?')
            AND try_cast(field AS DECIMAL(12, 2)) IS NOT NULL
        WHEN 'date' THEN regexp_full_match(field, '\d{4}-\d\d-\d\d')
            AND field >= '0001' AND try_cast(field AS DATE) IS NOT NULL
        ELSE lower(field) IN ('true', 'false')
    END
)
SELECT upload_id, target_table, fields,
       CASE
           WHEN (target_table IN (SELECT target_table FROM types)) IS NOT TRUE THEN 'unknown_target'
           WHEN fields IS NULL THEN 'malformed'
           WHEN upload_id IN (FROM mistyped) THEN 'bad_type'
           WHEN CASE target_table
               WHEN 'creators' THEN
                   length(fields['creator_name']) > 100 OR length(fields['niche']) > 80
               WHEN 'parent_companies' THEN
                   fields['company_name'] IS NULL OR length(fields['company_name']) > 100
               ELSE fields['collaboration_id'] IS NULL
                   OR fields['platform_id'] IS NULL
                   OR fields['metric_date'] IS NULL
                   OR try_cast(fields['lead_quality_score'] AS INTEGER) NOT BETWEEN 0 AND 100
                   OR try_cast(fields['impressions'] AS INTEGER) < list_max([
                       try_cast(fields[name] AS INTEGER)
                       FOR name IN ['unique_reach', 'clicks', 'likes']
                   ])
           END THEN 'broken_rule'
           ELSE 'ok'
       END AS status
FROM split
LEFT JOIN mapped USING (upload_id)
