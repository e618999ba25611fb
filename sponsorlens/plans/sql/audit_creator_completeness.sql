SELECT *, missing_name + missing_niche + missing_both + missing_platform AS total_incomplete
FROM (
    SELECT count(*) FILTER (creator_name IS NULL AND niche IS NOT NULL) AS missing_name,
           count(*) FILTER (creator_name IS NOT NULL AND niche IS NULL) AS missing_niche,
           count(*) FILTER (coalesce(creator_name, niche) IS NULL) AS missing_both,
           count(*) FILTER (creator_id NOT IN (SELECT creator_id FROM creator_platforms))
               AS missing_platform
    FROM creators
)
