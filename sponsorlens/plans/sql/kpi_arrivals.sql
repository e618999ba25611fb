-- uses: first_arrivals, impute_payments, titled_campaigns, title_cases
-- The KPI rows with the time at which each was received. A ratio is truncated to thousandths
-- by integer division and then rounded by the cast, which is exact.
WITH joined AS (
    SELECT * REPLACE (
               (SELECT titled FROM title_cases WHERE label = niche) AS niche,
               (SELECT titled FROM title_cases WHERE label = industry) AS industry,
               (SELECT titled FROM title_cases WHERE label = platform_name) AS platform_name
           ),
           (end_date - start_date)::INTEGER AS campaign_duration_days,
           (payment_amount * 100)::HUGEINT AS paid,
           coalesce(likes, 0)::HUGEINT + coalesce(comments, 0) + coalesce(shares, 0) AS reactions,
           if(impressions > 0, impressions::HUGEINT, NULL) AS per_view,
           if(clicks > 0, clicks::HUGEINT, NULL) AS per_click
    FROM first_arrivals
    JOIN impute_payments USING (collaboration_id)
    JOIN platforms USING (platform_id)
    JOIN creators USING (creator_id)
    JOIN titled_campaigns USING (campaign_id)
    JOIN brands USING (brand_id)
    JOIN parent_companies USING (company_id)
    SEMI JOIN collaboration_platforms USING (collaboration_id, platform_id)
    WHERE is_verified AND creator_name IS NOT NULL AND creators.niche IS NOT NULL
),
thousandths AS (
    SELECT *,
           campaign_goal IN ('Awareness', 'Reach') AS wants_views,
           campaign_goal = 'Lead Generation' AS wants_leads,
           campaign_goal = 'Conversion' AS wants_sales,
           reactions * 100000 // per_view AS milli_engagement_rate,
           clicks::HUGEINT * 100000 // per_view AS milli_ctr,
           if(wants_views, unique_reach::HUGEINT * 100000 // per_view, NULL)
               AS milli_unique_reach_rate,
           if(wants_views, paid * 10000 // per_view, NULL) AS milli_cpm,
           paid * 10 // if(wants_leads AND leads > 0, leads, NULL) AS milli_cpl,
           paid * 10 // if(wants_sales AND conversions > 0, conversions, NULL) AS milli_cpa,
           (revenue_generated * 100000)::HUGEINT // if(wants_sales AND paid > 0, paid, NULL)
               AS milli_roas,
           if(wants_sales, conversions::HUGEINT * 100000 // per_click, NULL)
               AS milli_conversion_rate,
           if(wants_leads, leads::HUGEINT * 100000 // per_click, NULL)
               AS milli_lead_conversion_rate,
           impressions::HUGEINT * 1000 // if(end_date > start_date, campaign_duration_days, NULL)
               AS milli_impressions_per_day,
           paid * 100000 // if(budget > 0, (budget * 100)::HUGEINT, NULL)
               AS milli_budget_utilisation_pct
    FROM joined
)
SELECT collaboration_id, creator_id, campaign_id, brand_id, company_id, creator_name, niche,
       follower_count, platform_name, brand_name, industry, company_name, campaign_name,
       campaign_type, campaign_goal, start_date, end_date, budget, campaign_duration_days,
       content_type, payment_amount, metric_date, impressions, unique_reach, clicks, likes, shares,
       comments, leads, conversions, revenue_generated, is_verified, lead_quality_score,
       (COLUMNS('^milli_(.*)') * 0.001)::DECIMAL(18, 2) AS "\1",
       received_at
FROM thousandths
