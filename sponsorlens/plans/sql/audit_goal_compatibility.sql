-- uses: titled_campaigns, title_cases
WITH allowed (campaign_goal, types, contents) AS (VALUES
    ('Awareness', ['Sponsored Post', 'Brand Ambassador', 'Paid Partnership'],
     ['Reel', 'Story', 'Video', 'Post']),
    ('Reach', ['Sponsored Post', 'Paid Partnership', 'Boosted Content'],
     ['Reel', 'Story', 'Video', 'Post']),
    ('Engagement', ['Giveaway', 'Challenge', 'Interactive Post', 'Sponsored Post'],
     ['Reel', 'Story', 'Live', 'Post', 'Challenge']),
    ('Lead Generation', ['Affiliate', 'Discount Code', 'Sign-Up Drive'],
     ['Post', 'Story', 'Blog', 'Reel']),
    ('Conversion', ['Affiliate', 'Product Review', 'Limited Offer', 'Discount Code'],
     ['Product Review', 'Reel', 'Video', 'Blog', 'Post'])
)
SELECT 'campaign_type' AS rule, campaign_goal, campaign_type AS value, count(*) AS violations
FROM titled_campaigns
JOIN allowed USING (campaign_goal)
WHERE NOT list_contains(types, campaign_type)
GROUP BY campaign_goal, campaign_type
UNION ALL
SELECT 'content_type', campaign_goal, titled, count(*)
FROM collaborations
JOIN title_cases ON label = content_type
JOIN titled_campaigns USING (campaign_id)
JOIN allowed USING (campaign_goal)
WHERE NOT list_contains(contents, titled)
GROUP BY campaign_goal, titled
