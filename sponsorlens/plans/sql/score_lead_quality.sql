-- uses: load_metrics, titled_campaigns, title_cases
WITH suits (niche, industries) AS (VALUES
    ('Beauty', ['Beauty', 'Health', 'Fashion']),
    ('Fitness', ['Fitness', 'Health', 'Food & Beverage']),
    ('Gaming', ['Gaming', 'Tech']),
    ('Tech', ['Gaming', 'Tech']),
    ('Food', ['Food & Beverage', 'Health']),
    ('Travel', ['Travel', 'Fashion', 'Food & Beverage']),
    ('Fashion', ['Fashion', 'Beauty']),
    ('Lifestyle', ['Beauty', 'Fashion', 'Health', 'Food & Beverage'])
),
measured AS (
    SELECT *, coalesce(likes, 0)::BIGINT + coalesce(comments, 0) + coalesce(shares, 0) AS reactions
    FROM load_metrics
)
SELECT collaboration_id, platform_id, metric_date,
       if(list_contains(industries, field.titled), 30, 0) AS match_points,
       if(impressions > 0, least(200 * reactions // nullif(impressions, 0), 50), 0)
           AS engagement_points,
       least(match_points + engagement_points, 100) AS score
FROM measured
JOIN collaborations USING (collaboration_id)
JOIN titled_campaigns USING (campaign_id)
LEFT JOIN brands USING (brand_id)
LEFT JOIN creators USING (creator_id)
LEFT JOIN title_cases AS field ON field.label = industry
LEFT JOIN title_cases AS topic ON topic.label = creators.niche
LEFT JOIN suits ON suits.niche = topic.titled
WHERE campaign_goal = 'Lead Generation'
