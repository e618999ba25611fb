-- Every label in use with its title case, worked out character by character.
SELECT label,
       coalesce(array_to_string([
           CASE
               WHEN NOT regexp_full_match(label[i], '\p{L}') THEN label[i]
               WHEN i > 1 AND regexp_full_match(label[i - 1], '[\p{L}\p{Nd}]') THEN lower(label[i])
               ELSE upper(label[i])
           END
           FOR i IN generate_series(1, length(label))
       ], ''), '') AS titled
FROM (
    SELECT niche AS label FROM creators
    UNION SELECT industry FROM brands
    UNION SELECT platform_name FROM platforms
    UNION SELECT campaign_goal FROM campaigns
    UNION SELECT campaign_type FROM campaigns
    UNION SELECT content_type FROM collaborations
)
WHERE label IS NOT NULL
